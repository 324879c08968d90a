"""Streaming scoring jobs. Each processes all available input and returns its stored output."""
