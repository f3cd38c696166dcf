"""Compute a report for many date and channel scopes in one pass over the facts.

Matching facts to date ranges is a range join. It is converted to an equi-join by exploding each scope into the months
it covers. The facts are pre-aggregated, so the fan-out to overlapping scopes duplicates totals rather than raw rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from spendsieve.functions.text import parse_date
from spendsieve.operators.filters import filter_without_pushdown
from spendsieve.operators.lookups import join_lookup
from spendsieve.operators.totals import condensed
from spendsieve.runtime import create_local_dataframe, materialize_with_metrics
from spendsieve.schema import CHANNEL_DAY_KEYS, SEGMENT, SEGMENT_DAY_KEYS
from spendsieve.scope import DEFAULT_END, DEFAULT_START, Scope

# Requests with the same values in these columns get the same response.
SCOPE_KEYS = ("route", "start_date", "end_date", "channel")


def with_defaults(requests: DataFrame) -> DataFrame:
    """Select each request's id and ``SCOPE_KEYS``, applying defaults for missing values. Values are not trimmed."""
    return requests.selectExpr(
        "request_id",
        "coalesce(raw_path, '/') AS route",
        f"coalesce(start_date, '{DEFAULT_START}') AS start_date",
        f"coalesce(end_date, '{DEFAULT_END}') AS end_date",
        "channel",
    )


def with_parsed_dates(scopes: DataFrame) -> DataFrame:
    """Add the parsed ``first_day`` and ``last_day``, and ``date_error``, which is null if both dates are valid."""
    return scopes.withColumns(
        {"first_day": parse_date("start_date"), "last_day": parse_date("end_date")}
    ).selectExpr(
        "*",
        """CASE WHEN first_day IS NULL THEN concat('start_date is no yyyy-MM-dd date: ', start_date)
                WHEN last_day IS NULL THEN concat('end_date is no yyyy-MM-dd date: ', end_date) END AS date_error""",
    )


def distinct_scopes(requests: DataFrame) -> DataFrame:
    """Deduplicate the output of ``with_defaults`` on ``SCOPE_KEYS``. ``scope_id`` is the scope's lowest request id."""
    return with_parsed_dates(
        requests.groupBy(*SCOPE_KEYS).agg(expr("min(request_id) AS scope_id"))
    )


def requested_scopes(requests: DataFrame, route: str) -> DataFrame:
    """Return the scopes requested for ``route`` that have valid dates. Dates are parsed per scope, not per request."""
    route_requests = with_defaults(requests.filter(col("raw_path") == route))
    return filter_without_pushdown(
        distinct_scopes(route_requests), "date_error IS NULL"
    )


def single_scope(spark: SparkSession, route: str, scope: Scope) -> DataFrame:
    """Build a one-row DataFrame for ``scope``, with id 0 and the same columns as ``distinct_scopes``."""
    scope_row = (
        0,
        route,
        scope.start_date.isoformat(),
        scope.end_date.isoformat(),
        scope.channel,
    )
    return with_parsed_dates(
        create_local_dataframe(
            spark,
            [scope_row],
            "scope_id bigint, " + ", ".join(f"{c} string" for c in SCOPE_KEYS),
        )
    )


def _month_number(date_sql: str) -> str:
    return f"coalesce(year({date_sql}) * 12 + month({date_sql}), 0)"


def _month_range() -> list[Column]:
    return [
        expr(_month_number(f"{bound}(event_date)")).alias(bound)
        for bound in ("min", "max")
    ]


def _join_to_scopes(
    daily: DataFrame, scopes: DataFrame, month_range: dict[str, int]
) -> DataFrame:
    """Join each row to every matching scope. Open-ended scopes are clamped to the ``month_range`` of the data."""
    first_month = f"greatest({_month_number('first_day')}, {month_range['min']})"
    last_month = f"least({_month_number('last_day')}, {month_range['max']})"
    scope_months = scopes.selectExpr(
        "scope_id",
        "route",
        "channel",
        "first_day",
        "last_day",
        f"explode(CASE WHEN {first_month} <= {last_month} THEN sequence({first_month}, {last_month}) END) AS month",
    )
    # Each row gets two join keys: its own channel, and null to match scopes without a channel filter.
    keyed = daily.selectExpr(
        "*",
        f"{_month_number('event_date')} AS month",
        "explode(array(platform, NULL)) AS channel",
    )
    joined = join_lookup(keyed, scope_months, ["month", "channel"])
    return joined.filter("event_date >= first_day AND event_date <= last_day").select(
        "scope_id", "route", *daily.columns
    )


class ChannelDailyTotals:
    """Facts aggregated by channel and day, materialized for reuse across batches of scopes."""

    def __init__(self, facts: DataFrame):
        self._days, self._months = materialize_with_metrics(
            condensed(facts, CHANNEL_DAY_KEYS), *_month_range()
        )

    def in_scopes(self, scopes: DataFrame) -> DataFrame:
        return _join_to_scopes(self._days, scopes, self._months)


def facts_in_scopes(
    facts: DataFrame, scopes: DataFrame, grain: tuple[str, ...]
) -> DataFrame:
    """Pre-aggregate facts for reports at ``grain`` and attach the ``scope_id`` and ``route`` of each matching scope.

    Daily segment totals are repartitioned by segment before the fan-out, so aggregating by scope and segment needs no
    further shuffle. Skew is bounded because each segment has at most one row per day by then.
    """
    if grain == CHANNEL_DAY_KEYS:
        return ChannelDailyTotals(facts).in_scopes(scopes)
    (month_range,) = facts.agg(*_month_range()).collect()
    return _join_to_scopes(
        condensed(facts, SEGMENT_DAY_KEYS).repartition(*SEGMENT),
        scopes,
        month_range.asDict(),
    )
