"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that run a job give it a new directory under `spark.checkpoint.dir` and return the output written there.
The `*_sql` modules provide equivalent DuckDB queries where the result can be expressed in SQL.
"""
