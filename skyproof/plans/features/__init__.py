"""Jobs that clean readings and derive their features."""
