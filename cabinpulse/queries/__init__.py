"""Predefined reports and job runners. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write output use a new directory under `spark.checkpoint.dir`; to choose the location, call the
underlying job directly. Each query with an exact result is paired with equivalent DuckDB SQL, which the tests
use as the reference implementation.
"""
