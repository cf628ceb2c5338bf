"""Exceptions for job failures that require operator action."""


class FraudLensError(Exception):
    """Base class for all library-specific errors."""


class StorageError(FraudLensError):
    """Raised when a table or directory is missing, unreadable or has unexpected contents."""


class NoTrainingDataError(FraudLensError):
    """Raised when there are no complete, labelled payments to train on."""


class NoModelError(FraudLensError):
    """Raised when the registry has no usable model with the requested name and version."""
