"""Structured Streaming jobs: bronze ingest, a live daily report and late-row routing."""
