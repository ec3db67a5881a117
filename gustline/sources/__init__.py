"""Data sources and sinks: tables, raw files, snapshots and databases."""
