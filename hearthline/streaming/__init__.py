"""Structured Streaming jobs for raw zone ingestion, live tables and alerts."""
