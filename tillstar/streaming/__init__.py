"""Structured Streaming jobs that keep the warehouse current as raw rows arrive."""
