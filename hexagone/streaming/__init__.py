"""Incremental loads on Structured Streaming: upserts and running counts."""
