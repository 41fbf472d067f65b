"""Exceptions raised by quotemill jobs."""


class QuotemillError(Exception):
    """Base class for job failures caused by input data or configuration."""


class MissingInputError(QuotemillError):
    """A required table, column or snapshot does not exist."""


class MalformedRowsError(QuotemillError):
    """A strict load found malformed cells. Missing values do not count as malformed."""


class InvalidKeyError(QuotemillError):
    """Incoming rows have a null or duplicate primary key."""


class ColumnMismatchError(QuotemillError):
    """The columns of incoming rows do not match the target table's schema."""


class ConcurrentWriteError(QuotemillError):
    """Another job modified the table after this job read it. Nothing was committed; retry the job."""


class WriteVerificationError(QuotemillError):
    """The written data does not match the expected output."""


class QualityGateError(QuotemillError):
    """At least one hard quality check failed."""


class ConvergenceError(QuotemillError):
    """An iterative fit did not converge within its iteration limit."""
