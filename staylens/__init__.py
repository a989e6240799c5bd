"""Streaming rating prediction for hotel reviews, with pipeline monitoring, on Apache Spark."""

__version__ = "0.1.0"
