"""End-to-end detection pipeline, from CSV input to the verdict file."""
