"""Batch jobs. Each takes a SparkSession and an export directory, and returns its result.

Jobs that write data also take `output`. If it is omitted, they write to a scratch directory that
exists for the lifetime of the Spark application.
"""
