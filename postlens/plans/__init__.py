"""Predefined queries. Each takes a SparkSession and a directory of Parquet tables and returns a DataFrame.

Queries that run a job give it a new scratch directory in shared storage and return the output written there.
"""
