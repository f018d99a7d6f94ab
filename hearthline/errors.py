"""Exceptions raised by Hearthline jobs."""


class HearthlineError(Exception):
    """Base class for all errors explicitly raised by this package."""


class EmptyRawZoneError(HearthlineError):
    """The raw zone is missing or empty, so there is nothing to clean."""


class PrimaryKeyError(HearthlineError):
    """Rows being written to the warehouse have a null or duplicate primary key."""


class MissingSharedDirectoryError(HearthlineError):
    """A cluster session is not configured with a directory accessible to all executors."""


class UnsafeOverwriteError(HearthlineError):
    """A write would overwrite files that were not produced by a previous run."""


class TableNameConflictError(HearthlineError):
    """The warehouse's table name is already used by another table in the catalog."""


class NotConvergedError(HearthlineError):
    """An iterative fit did not converge within the maximum number of iterations."""


class TableSwapInProgressError(HearthlineError):
    """A stored table cannot be read because a writer is swapping its files."""


class UnreadableFileError(HearthlineError):
    """An input file would be skipped because it has no home ID or Spark treats it as hidden."""
