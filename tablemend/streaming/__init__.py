"""Structured Streaming jobs that ingest, score and monitor records as they arrive."""
