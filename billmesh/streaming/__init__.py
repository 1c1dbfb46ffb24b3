"""Structured Streaming jobs over the landed payment feed."""
