"""Structured Streaming jobs: restartable ingest and running aggregates."""
