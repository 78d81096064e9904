"""Nightly price analytics for short-stay rentals, on Apache Spark."""

__version__ = "0.1.0"
