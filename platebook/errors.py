"""Exceptions that abort a job before it publishes any output."""


class PlatebookError(Exception):
    """Base class for errors raised explicitly by this library."""


class InvalidHeaderError(PlatebookError):
    """A source is missing a required column or has a duplicate column name."""


class UnreadableFileError(PlatebookError):
    """An input file is corrupt, so none of its rows can be trusted."""


class NoDataError(PlatebookError):
    """There is no data to load, or nothing has been published at the expected location."""


class QualityGateError(PlatebookError):
    """A data quality check that guards a write has failed."""


class ConnectionFailedError(PlatebookError):
    """A relational database cannot be reached with the given settings."""
