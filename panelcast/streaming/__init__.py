"""Structured Streaming jobs: incremental ingest and running per-key tables."""
