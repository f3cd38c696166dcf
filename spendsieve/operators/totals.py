"""Aggregations of the facts at the grains that reports use.

Every reported ratio is a ratio of sums; row-level ratios are never averaged. Facts are not deduplicated, so duplicate
rows all count. Map-side partial aggregation prevents skew from a dominant segment or channel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendsieve.functions.money import money_sum_by_type, ratio
from spendsieve.functions.periods import week_start
from spendsieve.runtime import materialize
from spendsieve.schema import MONEY_TYPE, SEGMENT

GroupKeys = Sequence[Column | str]

ROAS_COLUMNS = ("total_spend", "total_revenue", "roas")


def _sum_spend_and_revenue(
    facts: DataFrame, spend_alias: str, revenue_alias: str
) -> list[Column]:
    return [
        money_sum_by_type(facts, "ad_spend").alias(spend_alias),
        money_sum_by_type(facts, "revenue").alias(revenue_alias),
    ]


def condensed(facts: DataFrame, keys: GroupKeys) -> DataFrame:
    """Pre-aggregate facts by ``keys``, keeping column names so the result can replace them in any coarser report."""
    money_sums = _sum_spend_and_revenue(facts, "ad_spend", "revenue")
    return facts.groupBy(*keys).agg(
        *money_sums, F.sum("conversions").alias("conversions")
    )


def aggregate_roas(facts: DataFrame, keys: GroupKeys, *extra: Column) -> DataFrame:
    """Compute total spend, total revenue, any ``extra`` aggregates and blended return on ad spend (ROAS) per key."""
    totals = facts.groupBy(*keys).agg(
        *_sum_spend_and_revenue(facts, "total_spend", "total_revenue"), *extra
    )
    return totals.withColumn("roas", ratio("total_revenue", "total_spend"))


def performance(facts: DataFrame, keys: GroupKeys, *extra: Column) -> DataFrame:
    """Extend ``aggregate_roas`` with total conversions and cost per acquisition (CPA)."""
    totals = aggregate_roas(
        facts, keys, F.sum("conversions").alias("total_conversions"), *extra
    )
    return totals.withColumn(
        "cpa", ratio("total_spend", "total_conversions", MONEY_TYPE)
    )


def aggregate_segment_roas(facts: DataFrame, by: GroupKeys = ()) -> DataFrame:
    """Run ``aggregate_roas`` per group and segment, materialized because thresholds and cuts read it several times."""
    return materialize(aggregate_roas(facts, [*by, *SEGMENT]))


def daily_totals(facts: DataFrame, keys: GroupKeys = ("platform",)) -> DataFrame:
    """Sum spend and revenue per key for each day with data."""
    return facts.groupBy(*keys, "event_date").agg(
        *_sum_spend_and_revenue(facts, "daily_spend", "daily_revenue")
    )


def weekly_totals(facts: DataFrame, keys: GroupKeys = ("platform",)) -> DataFrame:
    """Compute spend, revenue and ROAS per key for each Monday-to-Sunday week with data."""
    grouped = facts.groupBy(*keys, week_start().alias("week_start"))
    totals = grouped.agg(
        *_sum_spend_and_revenue(facts, "weekly_spend", "weekly_revenue")
    )
    return totals.withColumn("weekly_roas", ratio("weekly_revenue", "weekly_spend"))
