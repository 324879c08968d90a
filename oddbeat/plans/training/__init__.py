"""Jobs that fit, tune and register models."""
