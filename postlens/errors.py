"""Exceptions that callers can catch and handle."""


class PostlensError(Exception):
    """Base class for all errors explicitly raised by this package."""


class MissingInputError(PostlensError):
    """A required table, directory or model is missing or contains no usable data."""


class InvalidInputError(PostlensError):
    """An input fails validation, e.g. it lacks a required column or exceeds a size limit."""


class TooLargeError(InvalidInputError):
    """A table that must fit on one machine, such as a model table, exceeds its row limit."""
