"""Batch jobs.

Every job takes a Spark session and the directory of input tables, and returns its result. A job that
writes tables also takes an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``.sql`` file named after a job defines its result in plain SQL.
"""
