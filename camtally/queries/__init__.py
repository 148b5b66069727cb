"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

A query runs a report or job on the directory's tables with default parameters. Jobs write to a
new directory under `spark.checkpoint.dir` and return the written data. Companion `*_sql` modules
define the exact expected results in DuckDB SQL, which the tests use as a reference.
"""
