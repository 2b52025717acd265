"""Batch jobs, grouped by domain. Each is a function of `(spark, data_dir)` plus keyword args."""
