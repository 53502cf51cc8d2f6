"""Runnable jobs, grouped by domain. Each takes a Spark session and a data directory and returns a DataFrame.

Jobs that write data use a new directory under ``spark.checkpoint.dir``.
"""
