"""Exceptions raised for missing or invalid job input."""


class StaysiftError(Exception):
    """Base class for all staysift errors."""


class MissingInputError(StaysiftError, FileNotFoundError):
    """A required directory, table or model does not exist."""


class InvalidSettingsError(StaysiftError, ValueError):
    """The settings are invalid regardless of the input data."""


class UnusableDataError(StaysiftError, ValueError):
    """The input data cannot be processed, e.g. a corpus with a single class."""


class SizeLimitExceededError(StaysiftError, ValueError):
    """Data that must fit in memory, such as the list of classes, exceeds its size limit."""
