"""Exceptions raised for invalid job inputs."""


class SchemaError(ValueError):
    """Raised when an input lacks the columns that a job requires."""


class DataQualityError(ValueError):
    """Raised when input values fail a job's data quality checks."""
