"""Date range and channel filters for reports."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# Default date range when the caller specifies no dates.
DEFAULT_START = date(1970, 1, 1)
DEFAULT_END = date(2100, 1, 1)

# The dashboard's period presets as start and end (month, day) pairs, and its default year.
PERIODS = {
    "full_year": ((1, 1), (12, 31)),
    "q1": ((1, 1), (3, 31)),
    "q2": ((4, 1), (6, 30)),
    "q3": ((7, 1), (9, 30)),
    "q4": ((10, 1), (12, 31)),
}
DASHBOARD_YEAR = 2024


@dataclass(frozen=True)
class Scope:
    """A report filter with inclusive start and end dates and an optional channel.

    Only ``channel=None`` selects all channels; any string, including an empty one, is matched exactly.
    """

    start_date: date = DEFAULT_START
    end_date: date = DEFAULT_END
    channel: str | None = None

    def __post_init__(self) -> None:
        if type(self.start_date) is not date or type(self.end_date) is not date:
            raise TypeError("start_date and end_date must be datetime.date values")

    @classmethod
    def period(
        cls,
        preset: str = "full_year",
        year: int = DASHBOARD_YEAR,
        channel: str | None = None,
    ) -> "Scope":
        """Create a scope from a period preset."""
        if preset not in PERIODS:
            raise ValueError(
                f"unknown period {preset!r}; choose from {', '.join(PERIODS)}"
            )
        start, end = PERIODS[preset]
        return cls(date(year, *start), date(year, *end), channel)

    def apply(self, facts_df: DataFrame) -> DataFrame:
        """Filter facts to this scope. The filters compare against literals to allow predicate pushdown."""
        filtered_df = facts_df.filter(
            f"event_date >= DATE '{self.start_date}' AND event_date <= DATE '{self.end_date}'"
        )
        return (
            filtered_df
            if self.channel is None
            else filtered_df.filter(col("platform") == self.channel)
        )


DEFAULT_SCOPE = Scope()
