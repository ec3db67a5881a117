"""Structured Streaming jobs that update tables as files, API responses and forecasts arrive."""
