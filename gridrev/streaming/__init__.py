"""Structured Streaming jobs: Bronze ingest, Silver maintenance and stream monitors."""
