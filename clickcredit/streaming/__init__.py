"""Structured Streaming jobs: log ingestion, incremental attribution and unique visits."""
