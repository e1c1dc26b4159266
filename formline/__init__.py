"""Spark jobs for motor-racing results: ingestion, cleaning, historical features and winner prediction."""

__version__ = "0.1.0"
