"""Exceptions that jobs raise for data problems, as opposed to invalid arguments."""


class MissingTableError(LookupError):
    """Raised when a required table does not exist in the namespace."""


class VerificationError(RuntimeError):
    """Raised when a job's output fails post-write validation."""
