"""Structured Streaming jobs: exactly-once feed ingest and running area totals."""
