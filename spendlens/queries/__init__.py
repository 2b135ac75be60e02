"""Built-in queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write tables also take an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
The `sql` package contains equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
