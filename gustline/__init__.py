"""Gustline: airport delay metrics from hourly weather forecasts, built on Apache Spark."""

from gustline.progress import enable_progress_logging

__version__ = "0.2.0"

enable_progress_logging()
