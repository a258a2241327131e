"""Batch jobs. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent DuckDB queries, which the tests
use as the reference for job results.
"""
