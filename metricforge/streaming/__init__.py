"""Structured Streaming ingest jobs."""
