"""Exceptions that callers are expected to handle."""

from collections.abc import Iterable


class LoadRefused(Exception):
    """A feed cannot be loaded. The fact table is left unchanged."""

    status = "refused"


class MissingColumns(LoadRefused):
    """The feed's header is missing required columns."""

    status = "bad_header"

    def __init__(self, columns: Iterable[str], source: str = "the feed"):
        self.columns = list(columns)
        super().__init__(f"{source} lacks required columns: {','.join(self.columns)}")


class ValueOverflow(LoadRefused):
    """Cleaned rows contain values that overflow the fact table's column types."""

    status = "overflow"

    def __init__(self, row_count: int, columns: Iterable[str]):
        self.rows = row_count
        self.columns = list(columns)
        super().__init__(
            f"{row_count} kept row(s) hold values too large for: {','.join(self.columns)}"
        )


class EmptyFeed(LoadRefused):
    """No rows passed cleaning, and the caller disallowed empty loads."""

    status = "empty"


class UnreadableFeedError(LoadRefused):
    """A feed was not found at the path given in its file notification."""

    status = "unreadable"


class ConstraintViolationError(LoadRefused):
    """The database rejected the rows because of a duplicate ID, a null or a negative metric."""

    status = "constraint"


class UnknownReport(ValueError):
    """No report exists with the requested name."""


class ConcurrentCommit(RuntimeError):
    """Another writer changed a table between this writer's read and its commit."""
