"""Structured Streaming versions of extraction, formatting, ingestion and the running aggregates."""
