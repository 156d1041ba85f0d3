"""Structured Streaming jobs over the live trip feed."""
