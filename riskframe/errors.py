"""Exceptions for errors that the caller can fix."""


class InputError(ValueError):
    """Raised when input data, a path or a setting is invalid."""


class NotFittedError(RuntimeError):
    """Raised when an encoder is used before it is fitted."""


class TrainingError(RuntimeError):
    """Raised when no model could be trained."""
