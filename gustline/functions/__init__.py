"""Column expressions that use only built-in Spark functions, for batch and streaming queries."""
