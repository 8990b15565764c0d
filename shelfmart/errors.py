"""Exceptions that jobs raise before modifying any stored data."""


class ShelfmartError(Exception):
    """Base class for all errors raised by this library."""


class SchemaError(ShelfmartError):
    """An input has missing, duplicate or incorrectly typed columns."""


class LayoutError(ShelfmartError):
    """A directory or table does not have the layout the job requires."""


class SettingError(ShelfmartError):
    """A required setting is missing from the Spark session configuration."""
