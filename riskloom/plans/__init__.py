"""Named queries and end-to-end jobs over a directory of input tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take ``output_dir``, which
defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent
DuckDB SQL queries that the tests use as reference implementations.
"""
