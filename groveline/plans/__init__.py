"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that write or stream use a new directory under ``spark.checkpoint.dir`` and return the
output stored there. To use custom paths, call the underlying jobs and consumers directly.
"""
