"""Batch jobs and reports, grouped by domain.

Each has a ``(spark, data_dir)`` entry point that runs on the tables in a data directory and returns
the result. Jobs that persist output also have a function that takes explicit inputs and output
paths; their entry points write to a new scratch directory under ``spark.checkpoint.dir``.
"""
