"""Structured Streaming jobs: continuous landing, upserts and daily totals."""
