"""Built-in jobs that run on the lender's tables.

Every job takes a Spark session and the input table directory, and returns a DataFrame. Jobs that write
files also take an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
The `*_sql` modules contain equivalent DuckDB queries, which the tests use as reference implementations.
"""
