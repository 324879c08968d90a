"""Anomaly detection models, including training and persistence."""
