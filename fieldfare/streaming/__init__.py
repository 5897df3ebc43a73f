"""Structured Streaming jobs over the quote feed."""
