"""Blended ROAS and cost reports by channel, by segment and for every combination of dimensions.

``by`` lists extra grouping columns, such as a scope id; the report is then computed separately for each group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc, desc_nulls_first

from spendsieve.functions.money import money_sum, ratio
from spendsieve.operators.ranking import SortOrder, with_window_position, with_position
from spendsieve.operators.totals import performance
from spendsieve.schema import MONEY_TYPE, SEGMENT


def best_channel_first() -> SortOrder:
    """Sort by ROAS descending. Channels with zero spend have null ROAS and sort first."""
    return [desc_nulls_first("roas"), "platform"]


def worst_segment_first() -> SortOrder:
    """Sort by ROAS ascending. Segments with zero spend sort last, so they never displace the worst performers."""
    return [asc_nulls_last("roas"), *SEGMENT]


def largest_spend_first() -> SortOrder:
    """Sort by total spend descending."""
    return [desc("total_spend"), *SEGMENT]


def channel_report(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute totals, ROAS and CPA per channel, ranked by ROAS descending."""
    return with_window_position(
        performance(facts, [*by, "platform"]), best_channel_first(), by
    )


def campaign_report(segments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank segment-level ``performance`` rows by ROAS ascending."""
    return with_position(segments, worst_segment_first(), by)


def performance_cube(facts: DataFrame) -> DataFrame:
    """Compute funnel and ROAS metrics for all 16 grouping sets of the dimensions; rolled-up dimensions are null.

    The cube expands its input 16 times, so the facts are pre-aggregated by segment.
    """
    measures = ("impressions", "clicks", "ad_spend", "revenue", "conversions")
    segments = facts.groupBy(*SEGMENT).agg(
        *(F.sum(measure).alias(measure) for measure in measures)
    )
    cube = segments.cube(*SEGMENT).agg(
        F.sum("impressions").alias("total_impressions"),
        F.sum("clicks").alias("total_clicks"),
        money_sum("ad_spend").alias("total_spend"),
        money_sum("revenue").alias("total_revenue"),
        F.sum("conversions").alias("total_conversions"),
    )
    return cube.withColumns(
        {
            "roas": ratio("total_revenue", "total_spend"),
            "cpa": ratio("total_spend", "total_conversions", MONEY_TYPE),
            "ctr": ratio("total_clicks", "total_impressions"),
            "cpc": ratio("total_spend", "total_clicks", MONEY_TYPE),
        }
    )
