"""Exception types that callers may want to handle separately."""


class WarehouseError(Exception):
    """Base class for all errors involving warehouse objects."""


class NotFound(WarehouseError, LookupError):
    """No live object, dropped object or statement has the given name."""


class ObjectAlreadyExistsError(WarehouseError):
    """An object with that name already exists, and the caller did not ask to replace it."""


class HistoryUnavailableError(WarehouseError):
    """The requested version is older than the table's retained history."""


class ConcurrentModificationError(WarehouseError):
    """The table was modified concurrently. The statement had no effect and can be retried."""


class LateCommitError(WarehouseError):
    """A change feed contains late-arriving changes that precede an already applied commit."""


class SourceConflictError(WarehouseError):
    """A source table and its stored copy have both changed, so neither can overwrite the other."""


class ValueConversionError(WarehouseError, ValueError):
    """A value cannot be converted to its column's type, so the whole statement was rejected."""


class LoadAbortedError(WarehouseError):
    """A strict load hit an invalid record. No rows were loaded; see the load history for errors."""
