"""Exceptions raised by the jobs."""

ZERO_RECORDS = "Zero Records"


class BatchRejectedError(Exception):
    """A batch was not applied. The target table and the feed are unchanged."""


class EmptyBatchError(BatchRejectedError):
    """The batch has no rows, which usually means that the sources have not been refreshed."""

    def __init__(self, message: str = ZERO_RECORDS) -> None:
        super().__init__(message)


class AmbiguousMatchError(BatchRejectedError):
    """Multiple batch rows match the same key, so the update is ambiguous."""


class SchemaMismatchError(BatchRejectedError):
    """The batch is missing a required column or has one that is incompatible with the target schema."""


class CorruptFeedError(Exception):
    """A feed folder is incomplete or does not contain the expected records."""


class LoadsFailedError(Exception):
    """At least one of the loads that were started together has failed."""
