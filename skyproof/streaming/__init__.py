"""Structured Streaming jobs over live feeds of readings and scores."""
