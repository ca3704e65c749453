"""Batch jobs. Each takes `(spark, data_dir, settings)` and returns its result."""
