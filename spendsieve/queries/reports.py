"""ROAS and cost reports by channel and segment, with their date and channel filters."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from spendsieve.operators import reports
from spendsieve.operators.catalog import CAMPAIGN_REPORT, CHANNEL_REPORT
from spendsieve.operators.totals import aggregate_roas
from spendsieve.queries import sql_parts as sql
from spendsieve.scope import Scope
from spendsieve.sources.datasets import read_facts


def roas_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return blended ROAS and CPA per channel, ordered by ROAS descending."""
    return CHANNEL_REPORT.build(read_facts(spark, data_dir))


ROAS_BY_CHANNEL_SQL = f"""
    SELECT *, row_number() OVER (ORDER BY {sql.BEST_FIRST}) AS position FROM {sql.performance("platform")}"""


def roas_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return blended ROAS and CPA per segment, ordered by ROAS ascending."""
    return CAMPAIGN_REPORT.build(read_facts(spark, data_dir))


ROAS_BY_CAMPAIGN_SQL = f"""
    SELECT *, row_number() OVER (ORDER BY {sql.WORST_FIRST}) AS position FROM {sql.performance(sql.SEGMENT_KEYS)}"""


def performance_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate funnel and ROAS metrics for every combination of the four dimensions."""
    return reports.performance_cube(read_facts(spark, data_dir))


PERFORMANCE_CUBE_SQL = f"""
    SELECT *, {sql.ratio("total_revenue", "total_spend")} AS roas,
           {sql.ratio("total_spend", "total_conversions", 2)} AS cpa,
           {sql.ratio("total_clicks", "total_impressions")} AS ctr, {sql.ratio("total_spend", "total_clicks", 2)} AS cpc
    FROM (SELECT {sql.SEGMENT_KEYS}, sum(impressions)::BIGINT AS total_impressions, sum(clicks)::BIGINT AS total_clicks,
                 sum(ad_spend) AS total_spend, sum(revenue) AS total_revenue,
                 sum(conversions)::BIGINT AS total_conversions
          FROM ad_performance GROUP BY CUBE ({sql.SEGMENT_KEYS}) HAVING count(*) > 0)"""


def filter_date_range(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 1, 1),
    end: date = date(2024, 3, 31),
) -> DataFrame:
    """Filter facts to an inclusive date range. Defaults to the first quarter of 2024."""
    return Scope(start, end).apply(read_facts(spark, data_dir)).drop("loaded_at")


FILTER_DATE_RANGE_SQL = f"""
    SELECT id, {sql.FIELDS} FROM ad_performance WHERE event_date BETWEEN '2024-01-01' AND '2024-03-31'"""


def filter_period(
    spark: SparkSession, data_dir: str, period: str = "full_year"
) -> DataFrame:
    """Filter facts to a dashboard period preset. Defaults to the full year, as the dashboard does."""
    return Scope.period(period).apply(read_facts(spark, data_dir)).drop("loaded_at")


FILTER_PERIOD_SQL = (
    f"SELECT id, {sql.FIELDS} FROM ad_performance WHERE year(event_date) = 2024"
)


def filter_channel(
    spark: SparkSession, data_dir: str, channel: str | None = None
) -> DataFrame:
    """Filter facts to one channel by exact match. As in any ``Scope``, omitting the channel selects all channels."""
    return (
        Scope(date.min, date.max, channel)
        .apply(read_facts(spark, data_dir))
        .drop("loaded_at")
    )


FILTER_CHANNEL_SQL = f"SELECT id, {sql.FIELDS} FROM ad_performance"


def biggest_channel_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts for the channel with the highest spend, breaking ties by name ascending."""
    top_channel = (
        aggregate_roas(read_facts(spark, data_dir), ["platform"])
        .orderBy(desc("total_spend"), "platform")
        .first()
    )
    return filter_channel(spark, data_dir, top_channel and top_channel.platform)


BIGGEST_CHANNEL_FACTS_SQL = f"""
    SELECT id, {sql.FIELDS} FROM ad_performance
    WHERE platform = (SELECT platform FROM ad_performance GROUP BY 1 ORDER BY sum(ad_spend) DESC, 1 LIMIT 1)"""
