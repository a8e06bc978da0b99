"""Exceptions that abort a job before it publishes any output."""


class DataError(Exception):
    """Base class for data problems that prevent a job from continuing."""


class MissingInputError(DataError):
    """Raised when there are no input files, snapshots or valid rows to read."""


class DataQualityError(DataError):
    """Raised when the input is readable but fails a data quality check."""


class QueryError(DataError):
    """Raised when a user's SQL query cannot be run against the tables."""
