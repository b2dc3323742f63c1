"""Predefined queries over a directory of patient tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write files accept an ``output``
directory, which defaults to a new one under the session's shared directory. Each module has a companion ``_sql``
module with the equivalent DuckDB SQL for the queries that can be expressed in SQL.
"""
