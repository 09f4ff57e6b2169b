"""Exceptions for expected job failures, so that a scheduler can distinguish them from crashes."""


class PedalcastError(Exception):
    """Base class for all expected job failures."""


class MissingInputError(PedalcastError):
    """A required input file, table or model version does not exist."""


class NotEnoughDataError(PedalcastError):
    """The input exists but contains too little data for the job."""


class InvalidRowsError(PedalcastError):
    """Rows do not match the expected schema or violate a key constraint."""


class ConcurrentWriteError(PedalcastError):
    """Another writer modified the table during a write. Nothing was committed; retry the job."""
