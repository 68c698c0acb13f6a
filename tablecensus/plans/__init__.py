"""Runnable jobs that wire sources, operators and outputs together.

Every job is called as ``job(spark, data_dir)`` and returns a DataFrame. Jobs that write output also
accept an output path, which defaults to a new directory under ``spark.checkpoint.dir``.

The ``.sql`` file named after a job is an independent reference implementation in DuckDB SQL. The tests
compare the two results.
"""
