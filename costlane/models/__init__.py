"""Spark ML models trained on the freight tables."""
