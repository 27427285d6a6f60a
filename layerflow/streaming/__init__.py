"""Structured Streaming jobs: landing, continuous flattening and running counts."""
