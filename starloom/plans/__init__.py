"""Predefined Spark jobs.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that
persist data also take ``output_dir``, which defaults to a new subdirectory of
``spark.checkpoint.dir``. Each job module has a matching ``*_sql`` module of DuckDB reference
queries, which the tests use to verify the job results.
"""
