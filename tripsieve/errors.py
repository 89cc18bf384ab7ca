"""Exceptions for user-correctable errors."""


class InputError(ValueError):
    """Raised when a required input is missing or incomplete."""
