"""Predefined queries that run each job over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Input tables are never
modified: any output is written to a new directory under ``spark.checkpoint.dir``.
The ``*_sql`` modules define equivalent DuckDB SQL queries, which the tests use as a reference.
"""
