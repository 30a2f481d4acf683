"""Structured Streaming jobs that keep event tables and per-account state current."""
