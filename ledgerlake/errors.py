"""Exceptions that callers may want to handle separately."""


class NoRecordsError(ValueError):
    """Raised when an append or merge receives no records."""


class LoadFailedError(RuntimeError):
    """Raised when a load exhausts its retries. The last error is chained as the cause."""


class CommitConflictError(RuntimeError):
    """Raised when a concurrent writer commits first. Nothing was committed, so retrying is safe."""
