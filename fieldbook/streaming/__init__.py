"""Structured Streaming jobs over arriving returns and forecasts."""
