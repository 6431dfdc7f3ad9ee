"""Ingest public transport feeds with Spark and monitor their data quality."""

__version__ = "0.1.0"
