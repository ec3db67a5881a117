"""Batch jobs that load weather service data into the serving table and run table maintenance."""
