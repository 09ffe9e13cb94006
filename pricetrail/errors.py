"""Exception types raised by pricetrail jobs."""


class PricetrailError(Exception):
    """Base class for errors that stop a job."""


class MissingSourceError(PricetrailError):
    """An input, feed or stored table was not found at the expected location."""


class SchemaMismatchError(PricetrailError):
    """An input is missing columns declared in its schema."""


class VerificationError(PricetrailError):
    """The output failed reconciliation with the input and was not published."""


class ConcurrentWriteError(PricetrailError):
    """Another job changed the same stored table first."""


class NotConvergedError(PricetrailError):
    """A model fit reached its iteration limit before converging."""
