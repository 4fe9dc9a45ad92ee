"""Structured Streaming jobs over the purchase and progress feeds."""
