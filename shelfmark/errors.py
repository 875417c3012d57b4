"""Exceptions raised for missing or invalid job input."""


class MissingDataError(FileNotFoundError):
    """A required table, file or model is missing from a directory."""


class SchemaError(ValueError):
    """An input is missing a declared column or has an unsupported shape."""


class SplitSizeError(ValueError):
    """The requested train and test sizes cannot be sampled from the data."""
