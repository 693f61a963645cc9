"""Structured Streaming ingestion of landed documents."""
