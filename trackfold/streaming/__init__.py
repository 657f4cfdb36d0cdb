"""Structured Streaming jobs over the tracking, registry and serving logs."""
