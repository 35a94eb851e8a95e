"""Jobs that split labelled readings and fit models."""
