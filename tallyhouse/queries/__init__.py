"""Predefined queries over a directory of input tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that write tables use a temporary warehouse in
the shared scratch directory. The `sql` directory holds equivalent plain SQL queries for cross-checking the results.
"""
