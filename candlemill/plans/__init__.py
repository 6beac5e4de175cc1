"""Predefined queries. Each takes a SparkSession and a dataset directory, and returns a DataFrame.

Datasets are read-only. Queries that write use their own sandbox store under
``spark.checkpoint.dir``, which previews a job's effect without modifying the source data. To update a
persistent store, call the same job from ``candlemill.jobs`` or ``candlemill.streaming``.
"""
