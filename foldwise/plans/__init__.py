"""Passenger survival jobs, composed from the generic operators and models.

Each function that takes `(spark, data_dir)` is an end-to-end query over a directory of Parquet
tables. Anything it writes goes to a new directory under `spark.checkpoint.dir`. Each `*_sql` module
provides DuckDB SQL reference implementations of its sibling module's queries, for use in tests.
"""
