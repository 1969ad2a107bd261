"""Structured Streaming jobs.

Each call processes the files that have arrived since the last call with the same ``output_dir``,
then returns the current result. ``results_sql`` defines the expected results in DuckDB SQL for the tests.
"""
