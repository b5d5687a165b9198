"""Named queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that persist output write it to a new directory under ``spark.checkpoint.dir``; call the
jobs and operators directly to choose the location. Each ``*_sql`` module defines the expected
results of the corresponding queries in DuckDB SQL, and the tests verify the queries against it.
"""
