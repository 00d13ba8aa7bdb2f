"""Ingest, store and analyse weather-station readings with PySpark."""

__version__ = "0.1.0"
