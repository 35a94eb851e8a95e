"""Incrementally maintained tables with idempotent batch updates."""
