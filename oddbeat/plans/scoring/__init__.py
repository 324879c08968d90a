"""Jobs that score readings in batches and report on the results."""
