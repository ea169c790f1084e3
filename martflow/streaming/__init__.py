"""Structured Streaming jobs: deduplicating ingest and running aggregates that survive restarts."""
