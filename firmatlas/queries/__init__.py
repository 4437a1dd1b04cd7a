"""Predefined queries: functions of ``(spark, data_dir)`` over a directory of Parquet input tables.

A query that wraps a job runs it in a trial warehouse and returns its output, so the input directory is never modified.
Companion ``*_sql`` modules provide equivalent DuckDB SQL where possible; the tests compare the two implementations.
"""
