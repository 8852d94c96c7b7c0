"""Analyses built from the reusable operators.

In each analysis package, ``queries`` contains functions that take ``(spark, data_dir)`` and read a
directory with one Parquet table per dataset, ``jobs`` contains entry points that take input and output
locations, and ``sql`` contains DuckDB reference queries used to test the deterministic results.
"""
