"""Column expressions for JSON with an unknown schema, using only built-in Spark functions."""
