"""Structured Streaming jobs that keep enriched tables and reports current as raw rows arrive."""
