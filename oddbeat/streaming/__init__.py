"""Structured Streaming sinks, live reports and query lifecycle management."""
