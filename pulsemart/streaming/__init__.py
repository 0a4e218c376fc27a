"""Structured Streaming forms of ingestion and enrichment."""
