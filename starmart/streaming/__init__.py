"""Structured Streaming ingestion of raw extracts in micro-batches."""
