"""Calendar bucketing helpers. All buckets are dates or integers, so they are independent of the session time zone."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import trunc, unix_date


def week_start(date_col: str = "event_date") -> Column:
    """Return the Monday on or before the date."""
    return trunc(date_col, "week")


def month_start(date_col: str = "event_date") -> Column:
    """Return the first day of the calendar month."""
    return trunc(date_col, "month")


def quarter_start(date_col: str = "event_date") -> Column:
    """Return the first day of the calendar quarter."""
    return trunc(date_col, "quarter")


def calendar_day_window(
    partition_cols: tuple[str, ...], start: int, end: int = 0
) -> WindowSpec:
    """Return a range window over each daily series, from ``start`` to ``end`` calendar days after the row's date."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(unix_date("event_date"))
        .rangeBetween(start, end)
    )
