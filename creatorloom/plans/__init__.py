"""Batch jobs.

Functions that take DataFrames are composable transformations. Functions that take
``(spark, data_dir)`` are runnable jobs: they read their inputs from ``data_dir`` and, if they
have a ``warehouse_dir`` argument, write their output there.
"""
