"""Composed jobs and the named queries, each a function of ``(spark, data_dir)``."""
