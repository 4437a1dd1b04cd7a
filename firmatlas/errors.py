"""Exceptions for expected job failures, always raised before any incorrect data is published."""


class FirmatlasError(Exception):
    """Base class for all errors raised by this package."""


class InputError(FirmatlasError):
    """A job's inputs are missing, unreadable or invalid."""


class WarehouseError(FirmatlasError):
    """Stored data is not in the state that a job requires."""
