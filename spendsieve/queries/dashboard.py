"""Queries for the dashboard panels."""

from pyspark.sql import DataFrame, SparkSession

from spendsieve.operators import dashboard
from spendsieve.operators.totals import ROAS_COLUMNS
from spendsieve.plans.exports import refresh_dashboard
from spendsieve.queries import sql_parts as sql
from spendsieve.runtime import new_scratch_path
from spendsieve.schema import SEGMENT
from spendsieve.scope import Scope
from spendsieve.sources.datasets import read_facts

_YEAR_FACTS_SQL = "(SELECT * FROM ad_performance WHERE year(event_date) = 2024)"
_PERIOD_FACTS_SQL = f"(SELECT *, unnest(['full_year', 'q' || quarter(event_date)]) AS period FROM {_YEAR_FACTS_SQL})"
_PRESET_FACTS_SQL = (
    f"(SELECT *, unnest([platform, NULL]) AS channel FROM {_PERIOD_FACTS_SQL})"
)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    scope: Scope | None = None,
    root: str | None = None,
) -> DataFrame:
    """Write all dashboard panels for a scope (the default period if omitted) and return the headline KPIs."""
    root = root or new_scratch_path(spark, "dashboard")
    return refresh_dashboard(
        read_facts(spark, data_dir), root, scope or Scope.period()
    )["headline"]


DASHBOARD_REFRESH_SQL = f"""
    SELECT {sql.PORTFOLIO_METRICS}, count(*) AS segments, greatest(ceil(count(*) / 10), 1)::BIGINT AS page_count,
           {sql.WASTE_METRICS}
    FROM {sql.segments_with_flag(_YEAR_FACTS_SQL)}"""


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend, total revenue and blended ROAS."""
    return dashboard.portfolio_totals(read_facts(spark, data_dir))


PORTFOLIO_KPIS_SQL = (
    f"SELECT {sql.PORTFOLIO_METRICS} FROM {sql.performance('platform')}"
)


def dashboard_kpis_all_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs for every combination of period preset and channel filter."""
    return dashboard.preset_figures(read_facts(spark, data_dir))


DASHBOARD_KPIS_ALL_PRESETS_SQL = f"""
    WITH choices AS (
        SELECT unnest(['full_year', 'q1', 'q2', 'q3', 'q4']) AS period, channel
        FROM (SELECT platform AS channel FROM ad_performance UNION SELECT NULL))
    SELECT c.period, c.channel, {sql.PORTFOLIO_METRICS}, count(platform) AS segments, {sql.WASTE_METRICS}
    FROM choices c LEFT JOIN {sql.segments_with_flag(_PRESET_FACTS_SQL, "period, channel")} s
      ON c.period = s.period AND c.channel IS NOT DISTINCT FROM s.channel
    GROUP BY 1, 2"""


def flagged_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole segment table, with labels, wasted-spend flags and pages."""
    table = dashboard.segment_table(read_facts(spark, data_dir))
    return table.select(*SEGMENT, "segment_key", *ROAS_COLUMNS, "is_flagged", "page")


FLAGGED_SEGMENTS_SQL = f"""
    SELECT {sql.SEGMENT_KEYS}, concat_ws('|', {sql.SEGMENT_KEYS}) AS segment_key, total_spend, total_revenue, roas, is_flagged,
           (row_number() OVER (ORDER BY {sql.WORST_FIRST}) - 1) // 10 AS page
    FROM {sql.segments_with_flag()}"""


def segment_page(spark: SparkSession, data_dir: str, page: int = 0) -> DataFrame:
    """Return one page of segments per period preset and channel filter. Defaults to the ten with the lowest ROAS."""
    return dashboard.preset_pages(read_facts(spark, data_dir), page)


SEGMENT_PAGE_SQL = f"""
    SELECT period, channel, row_number() OVER (PARTITION BY period, channel ORDER BY {sql.WORST_FIRST}) AS position,
           {sql.SEGMENT_KEYS}, total_spend, total_revenue, roas,
           ceil(count(*) OVER (PARTITION BY period, channel) / 10)::BIGINT AS page_count
    FROM {sql.performance(f"period, channel, {sql.SEGMENT_KEYS}", _PRESET_FACTS_SQL)} QUALIFY position <= 10"""


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly spend and revenue across all channels for every period preset."""
    return dashboard.preset_trends(read_facts(spark, data_dir)).orderBy(
        "period", "week_start"
    )


WEEKLY_TREND_SQL = f"""
    SELECT period, week_start, weekly_spend AS spend, weekly_revenue AS revenue FROM {sql.weekly("period", _PERIOD_FACTS_SQL)}"""
