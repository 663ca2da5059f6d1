"""Predefined jobs. Each takes a Spark session and a data directory, and returns its result.

Jobs that publish output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module holds reference DuckDB queries for the
corresponding job module, and the tests compare their results.
"""
