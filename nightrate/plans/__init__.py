"""Rental data jobs, organized by domain.

Each domain has ``transforms`` (DataFrames in, DataFrames out), ``jobs`` (entry points that take
a SparkSession and a data directory) and ``.sql`` reference queries that define the jobs' results.
"""
