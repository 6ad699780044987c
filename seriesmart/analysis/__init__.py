"""Reports on the monthly panel, implemented using only Spark built-in functions."""
