"""Incremental versions of the batch jobs, built on Structured Streaming.

Each job processes the data that arrived since its last run with the same output directory,
updates its table and returns it. No watermark is set, so late data is never dropped.
"""
