"""Predefined queries over a directory of Parquet datasets.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write to
a scratch lake and never touch production tables. Constants ending in ``_SQL`` hold the equivalent
DuckDB SQL, used as an independent check of the corresponding query.
"""
