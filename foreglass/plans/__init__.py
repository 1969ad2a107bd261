"""Batch jobs and reports.

Each job takes a SparkSession and the directory of input tables and returns a DataFrame. Jobs that write
output also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules hold DuckDB reference queries that give exact results for the tests.
"""
