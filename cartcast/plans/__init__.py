"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains one Parquet dataset per input table, named ``<table>.parquet``. Queries that
write data use a new scratch directory, so they are isolated from each other.

Each ``*_sql`` module provides equivalent DuckDB SQL as an independent reference implementation.
"""
