"""Data-related exceptions raised by jobs."""


class MissingColumnError(ValueError):
    """Raised when a table is missing a required column."""


class ReconciliationError(RuntimeError):
    """Raised when rows or amounts are lost or double-counted between two stages."""


class NoTrainingDataError(ValueError):
    """Raised when there are no labelled rows to train a model on."""
