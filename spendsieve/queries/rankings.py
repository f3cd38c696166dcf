"""Standalone rankings for the sort orders used in reports. Each reads only the columns needed for its sort."""

from pyspark.sql import DataFrame, SparkSession

from spendsieve.operators.ranking import with_window_position, with_position
from spendsieve.operators.reports import (
    best_channel_first,
    largest_spend_first,
    worst_segment_first,
)
from spendsieve.operators.totals import aggregate_roas
from spendsieve.queries import sql_parts as sql
from spendsieve.schema import CHANNEL_DAY_KEYS, SEGMENT
from spendsieve.sources.datasets import read_facts


def _ranking_sql(keys: str, measure: str, order_by: str) -> str:
    return f"SELECT {keys}, {measure}, row_number() OVER (ORDER BY {order_by}) AS position FROM {sql.performance(keys)}"


def channels_best_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by ROAS descending, with zero-spend channels first."""
    channels = aggregate_roas(read_facts(spark, data_dir), ["platform"]).select(
        "platform", "roas"
    )
    return with_window_position(channels, best_channel_first())


CHANNELS_BEST_FIRST_SQL = _ranking_sql("platform", "roas", sql.BEST_FIRST)


def segments_worst_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank segments by ROAS ascending, with zero-spend segments last."""
    return with_position(
        aggregate_roas(read_facts(spark, data_dir), SEGMENT).select(*SEGMENT, "roas"),
        worst_segment_first(),
    )


SEGMENTS_WORST_FIRST_SQL = _ranking_sql(sql.SEGMENT_KEYS, "roas", sql.WORST_FIRST)


def candidates_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all segments by spend descending, the order used by the underperformer reports."""
    segments = aggregate_roas(read_facts(spark, data_dir), SEGMENT).select(
        *SEGMENT, "total_spend"
    )
    return with_position(segments, largest_spend_first())


CANDIDATES_BY_SPEND_SQL = _ranking_sql(
    sql.SEGMENT_KEYS, "total_spend", f"total_spend DESC, {sql.SEGMENT_KEYS}"
)


def series_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the distinct channel-date pairs, ordered by channel and then date."""
    return with_position(
        read_facts(spark, data_dir).select(*CHANNEL_DAY_KEYS).distinct(),
        CHANNEL_DAY_KEYS,
    )


SERIES_IN_TIME_ORDER_SQL = """
    SELECT platform, event_date, row_number() OVER (ORDER BY platform, event_date) AS position
    FROM ad_performance GROUP BY platform, event_date"""
