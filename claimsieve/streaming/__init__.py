"""Streaming jobs. Each takes `(spark, data_dir, settings)` and returns its stored output."""
