"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write use a temporary warehouse; the data directory is never modified. Most queries have a matching
``*_SQL`` constant with a reference implementation in plain DuckDB SQL, which is not designed to scale. The tests
compare the two results.
"""
