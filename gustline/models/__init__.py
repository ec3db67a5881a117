"""Regression, classification and clustering models trained on the hourly data."""
