"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Queries that write tables use a new directory under `spark.checkpoint.dir`; call the jobs in `plans`
and `streaming` to choose the output path. The `*_sql` modules provide equivalent plain SQL for tests.
"""
