"""Exceptions raised when a job aborts without making any changes."""


class JobPreconditionError(RuntimeError):
    """The job cannot run safely on the tables in their current state."""


class ExportValidationError(JobPreconditionError):
    """An exported table is missing or violates its declared schema."""


class ConcurrentWriteError(JobPreconditionError):
    """Another job committed to the same output directory first; retry this job."""
