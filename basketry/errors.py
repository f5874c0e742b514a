"""Custom exceptions raised by basketry jobs."""


class MalformedInputError(ValueError):
    """Raised in strict mode for a malformed line that would otherwise be quarantined."""


class RunStopped(RuntimeError):
    """Raised when a resumable run is asked to stop before it completes."""
