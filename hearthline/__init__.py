"""Ingestion, cleaning and analytics of home climate telemetry on Spark."""

__version__ = "0.1.0"
