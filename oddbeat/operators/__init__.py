"""Skew-resistant DataFrame transformations. None requires a key's rows to fit in a single task."""
