"""Jobs that evaluate saved models."""
