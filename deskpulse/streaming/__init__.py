"""Structured Streaming jobs over call-record files as they land."""
