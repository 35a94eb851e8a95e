"""Jobs that evaluate a detector using its archived validation scores."""
