"""Column expressions implemented using only Spark built-in functions."""
