"""Read-only queries for dashboards, operations and data quality."""
