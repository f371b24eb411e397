"""Structured Streaming versions of the ingest-side jobs."""
