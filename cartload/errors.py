"""Exceptions for job failures caused by bad or missing data."""


class DataError(Exception):
    """Base class for this library's errors."""


class MissingDataError(DataError):
    """An input or a stored output is missing or was only partially written."""


class InvalidSourceError(DataError):
    """A source is missing required columns or rows."""


class IntegrityError(DataError):
    """Data violates a constraint of the target store, such as a unique key."""
