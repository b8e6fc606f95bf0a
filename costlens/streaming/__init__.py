"""Structured Streaming jobs: log ingestion and continuously maintained aggregates."""
