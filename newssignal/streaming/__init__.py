"""Structured Streaming ingestion and incremental aggregates."""
