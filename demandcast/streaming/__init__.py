"""Structured Streaming building blocks for trip ingest, the live panel and request answers."""
