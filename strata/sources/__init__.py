"""Schemas, raw table readers and the CSV extract parser."""
