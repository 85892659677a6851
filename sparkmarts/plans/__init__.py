"""Batch marts, reports and jobs, with one package per domain.

In each package, DataFrame transformations do no I/O of their own, and ``jobs`` write tables and files.
``queries`` and ``extracts`` run them against a data directory and all have the signature ``(spark, data_dir)``.
``duckdb_sql`` provides independent reference queries for the tests.
"""
