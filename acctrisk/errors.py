"""Errors that a user can fix."""


class InputError(ValueError):
    """Raised when an input, saved model or setting is invalid."""
