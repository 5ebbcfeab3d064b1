"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

The ``*_sql`` modules contain equivalent DuckDB SQL, which the tests use as a reference.
"""
