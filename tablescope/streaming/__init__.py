"""Incremental dashboard aggregates with Structured Streaming."""
