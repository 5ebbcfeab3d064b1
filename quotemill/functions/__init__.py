"""Spark SQL expression builders for text parsing, IEEE arithmetic and column names."""
