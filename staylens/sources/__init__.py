"""Data sources and sinks: datasets, CSV files, topics and result tables."""
