"""Runnable jobs.

Every job takes a Spark session and an input directory and returns a DataFrame. Jobs that write
also take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

For a module ``x``, ``x_sql`` provides DuckDB reference queries for the results expressible in SQL.
The queries share no code with the jobs, and the tests check that their outputs match.
"""
