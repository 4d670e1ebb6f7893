"""Exceptions raised for invalid job input."""


class DataError(ValueError):
    """Raised when the data violates an assumption required for a correct result."""
