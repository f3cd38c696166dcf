"""Dashboard datasets: headline metrics, the weekly trend and the paginated segment table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit, zeroifnull

from spendsieve.functions.money import money_sum_or_zero, unrounded_ratio
from spendsieve.functions.periods import quarter_start
from spendsieve.functions.text import segment_label
from spendsieve.operators.lookups import join_null_safe
from spendsieve.operators.ranking import top_n_per_group
from spendsieve.operators.reports import campaign_report, worst_segment_first
from spendsieve.operators.totals import (
    ROAS_COLUMNS,
    condensed,
    performance,
    aggregate_segment_roas,
    weekly_totals,
)
from spendsieve.operators.waste import waste_metrics, with_flag
from spendsieve.runtime import create_local_dataframe
from spendsieve.schema import SEGMENT
from spendsieve.scope import DASHBOARD_YEAR, PERIODS, Scope

PAGE_SIZE = 10
PRESET_KEYS = ("period", "channel")


def page_count(row_count_expr: str, page_size: int = PAGE_SIZE) -> Column:
    """Return the number of pages needed for the given row count. An empty table still has one page."""
    return expr(f"greatest(({row_count_expr} + {page_size - 1}) div {page_size}, 1)")


def _portfolio_aggregates(spend_column: str, revenue_column: str) -> list[Column]:
    return [
        money_sum_or_zero(spend_column).alias("total_spend"),
        money_sum_or_zero(revenue_column).alias("total_revenue"),
        zeroifnull(unrounded_ratio(F.sum(revenue_column), F.sum(spend_column))).alias(
            "blended_roas"
        ),
    ]


def portfolio_totals(facts: DataFrame) -> DataFrame:
    """Return one row with total spend, total revenue and unrounded blended ROAS (0 when there is no spend)."""
    return facts.agg(*_portfolio_aggregates("ad_spend", "revenue"))


def headline_metrics(
    segments: DataFrame, by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Portfolio totals and the wasted-spend figure per group of segments that carry their flag."""
    return segments.groupBy(*by).agg(
        *_portfolio_aggregates("total_spend", "total_revenue"),
        count("*").alias("segments"),
        *extra_aggs,
        *waste_metrics(),
    )


def zero_fill_metrics(
    groups: DataFrame, metrics: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Left-join the metrics to every group, filling missing values with 0."""
    metric_columns = [name for name in metrics.columns if name not in by]
    return join_null_safe(groups, metrics, by, "left").withColumns(
        {name: zeroifnull(name) for name in metric_columns}
    )


def segment_table(facts: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Every segment, worst first, with its label, thresholds, wasted-spend flag, position and zero-based page."""
    ranked = campaign_report(performance(facts, SEGMENT))
    return with_flag(ranked).withColumns(
        {
            "segment_key": segment_label(),
            "page": expr(f"(position - 1) div {page_size}"),
        }
    )


def spend_trend(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return weekly spend and revenue summed across channels."""
    return weekly_totals(facts, by).selectExpr(
        *by, "week_start", "weekly_spend AS spend", "weekly_revenue AS revenue"
    )


def _explode_periods(df: DataFrame) -> DataFrame:
    """Explode each row into two periods: the full year and its quarter. Expects data for a single year."""
    return df.selectExpr(
        "*", "explode(array('full_year', concat('q', quarter(event_date)))) AS period"
    )


def _preset_segments(facts: DataFrame, year: int) -> DataFrame:
    """Compute segment ROAS for every matching period and channel preset. A null channel means all channels."""
    quarterly_totals = condensed(
        Scope.period(year=year).apply(facts),
        [*SEGMENT, quarter_start().alias("event_date")],
    )
    segments = aggregate_segment_roas(_explode_periods(quarterly_totals), ["period"])
    return segments.selectExpr("*", "explode(array(platform, NULL)) AS channel")


def preset_trends(facts: DataFrame, year: int = DASHBOARD_YEAR) -> DataFrame:
    """Compute ``spend_trend`` for every period preset. Weeks that cross a boundary include only in-period days."""
    daily_totals = condensed(Scope.period(year=year).apply(facts), ["event_date"])
    return spend_trend(_explode_periods(daily_totals), ["period"])


def preset_figures(facts: DataFrame, year: int = DASHBOARD_YEAR) -> DataFrame:
    """Compute ``headline_metrics`` for every period and channel preset, including those without data."""
    all_channels = create_local_dataframe(
        facts.sparkSession, [(None,)], "channel string"
    )
    channels = (
        facts.selectExpr("platform AS channel").distinct().unionByName(all_channels)
    )
    presets = channels.select(explode(lit(list(PERIODS))).alias("period"), "channel")
    metrics = headline_metrics(
        with_flag(_preset_segments(facts, year), PRESET_KEYS), PRESET_KEYS
    )
    return zero_fill_metrics(presets, metrics, PRESET_KEYS)


def preset_pages(
    facts: DataFrame,
    page: int = 0,
    page_size: int = PAGE_SIZE,
    year: int = DASHBOARD_YEAR,
) -> DataFrame:
    """Return the given zero-based page of the segment table for every period and channel preset."""
    if page < 0 or page_size < 1:
        raise ValueError("page must not be negative, and page_size must be positive")
    segments = _preset_segments(facts, year)
    ranked = top_n_per_group(
        segments, worst_segment_first(), PRESET_KEYS, (page + 1) * page_size
    )
    page_counts = segments.groupBy(*PRESET_KEYS).agg(
        page_count("count(*)", page_size).alias("page_count")
    )
    return join_null_safe(
        ranked.filter(f"position > {page * page_size}"), page_counts, PRESET_KEYS
    ).select(*PRESET_KEYS, "position", *SEGMENT, *ROAS_COLUMNS, "page_count")
