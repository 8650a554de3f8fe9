"""Scalar helpers that take and return Spark SQL expression strings, using only built-in functions."""
