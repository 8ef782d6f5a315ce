"""Structured Streaming jobs: running counts, stream-static joins, upserts and parsing."""
