"""Ingest uploaded CSV files into the warehouse: publishing, validation, cleaning and loading."""
