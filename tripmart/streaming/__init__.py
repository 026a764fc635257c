"""Structured Streaming jobs: file-stream loads and continuously maintained reports."""
