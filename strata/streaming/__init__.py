"""Incremental (Structured Streaming) ingestion into the silver layer."""
