"""Exceptions raised by tierflow jobs."""


class TierflowError(Exception):
    """Base class for non-retryable errors caused by a job's input data or arguments."""


class SchemaError(TierflowError):
    """Rows cannot be converted to the requested schema."""


class DataQualityError(TierflowError):
    """A job in strict mode found invalid data that it would otherwise have quarantined. Nothing was committed."""


class VersionError(TierflowError):
    """A table or version was never committed, or its data has expired."""


class LimitExceededError(TierflowError):
    """A size limit was exceeded, such as the maximum number of columns or partitions."""
