"""Structured Streaming jobs over the landed API pages."""
