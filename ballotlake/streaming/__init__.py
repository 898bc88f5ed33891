"""Structured Streaming jobs that keep extraction and totals current."""
