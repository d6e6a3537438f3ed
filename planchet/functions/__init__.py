"""Column expressions for text, numbers, dates and JSON, using only built-in Spark functions."""
