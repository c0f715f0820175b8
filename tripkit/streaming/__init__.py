"""Structured Streaming jobs: incremental daily summaries and text tagging."""
