"""Structured Streaming jobs: tick ingest, live bars, quotes, lateness and capture decoding."""
