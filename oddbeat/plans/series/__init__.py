"""Jobs that process sensor time series."""
