"""Structured Streaming jobs: file ingest and continuously maintained results."""
