"""Data sources and sinks: Parquet folders, package files and databases."""
