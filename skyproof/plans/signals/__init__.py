"""Rule-based jobs that detect specific attacks without a model."""
