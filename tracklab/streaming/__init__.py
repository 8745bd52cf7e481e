"""Incremental processing of delivered lines with Structured Streaming."""
