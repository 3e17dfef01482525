"""Structured Streaming jobs over the device message feed."""
