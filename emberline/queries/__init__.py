"""Predefined queries. Each takes a SparkSession and an archive directory and returns a DataFrame.

A query that wraps a job replays the archive into a scratch directory under
``spark.checkpoint.dir``, runs the job there and returns the job's stored output.
"""
