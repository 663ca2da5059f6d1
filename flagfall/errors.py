"""Custom exceptions raised by jobs."""


class MissingInputError(FileNotFoundError):
    """Raised when a required file, month, column or table is missing."""
