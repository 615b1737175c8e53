"""Public exceptions raised by the library."""


class DataQualityError(ValueError):
    """The data failed a quality check enforced by the job. Nothing was published."""


class MissingTableError(LookupError):
    """The store has no table with the requested name or kind."""


class ConcurrentWriteError(RuntimeError):
    """Another job published to the same store first. Nothing was published; retry the job."""
