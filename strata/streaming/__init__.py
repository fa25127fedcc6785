"""Structured Streaming: file-stream sources, incremental ingest, cleansing,
watermarked windows and de-duplication, and per-batch upserts."""
