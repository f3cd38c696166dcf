"""Budget reallocation queries."""

from pyspark.sql import DataFrame, SparkSession

from spendsieve.operators import budgets
from spendsieve.queries import sql_parts as sql
from spendsieve.sources.datasets import read_facts


def spend_efficiency_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative spend saved and revenue lost by removing segments in ascending ROAS order."""
    return budgets.efficiency_curve(read_facts(spark, data_dir))


SPEND_EFFICIENCY_CURVE_SQL = f"""
    SELECT * EXCLUDE (spend, revenue),
           {sql.ratio("revenue - cumulative_revenue", "spend - cumulative_spend")} AS remaining_roas
    FROM (
        SELECT {sql.SEGMENT_KEYS}, total_spend, total_revenue, roas, row_number() OVER worst AS position,
               sum(total_spend) OVER worst AS cumulative_spend, sum(total_revenue) OVER worst AS cumulative_revenue,
               sum(total_spend) OVER () AS spend, sum(total_revenue) OVER () AS revenue
        FROM {sql.performance(sql.SEGMENT_KEYS)} WHERE total_spend > 0 WINDOW worst AS (ORDER BY {sql.WORST_FIRST}))"""


def reallocation_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each flagged segment to the highest-ROAS unflagged segment in its market with at least median spend."""
    return budgets.reallocation_targets(read_facts(spark, data_dir))


REALLOCATION_TARGETS_SQL = f"""
    WITH segments AS {sql.segments_with_flag()},
    targets AS (
        SELECT industry, country, platform AS target_platform, campaign_type AS target_campaign_type,
               roas AS target_roas
        FROM segments WHERE total_spend >= median_spend AND roas IS NOT NULL AND NOT is_flagged
        QUALIFY row_number() OVER (PARTITION BY industry, country ORDER BY roas DESC, platform, campaign_type) = 1)
    SELECT {sql.SEGMENT_KEYS}, total_spend, total_revenue, roas, target_platform, target_campaign_type, target_roas,
           round(total_spend::DECIMAL(18,2) * (target_roas - roas)::DECIMAL(20,4), 2) AS revenue_gain
    FROM segments LEFT JOIN targets USING (industry, country) WHERE is_flagged"""


def capped_budget_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate wasted spend to efficient segments, capping each at twice its current spend."""
    return budgets.capped_reallocation(read_facts(spark, data_dir))


CAPPED_BUDGET_REALLOCATION_SQL = f"""
    WITH segments AS {sql.segments_with_flag()},
    receivers AS (SELECT * FROM segments WHERE total_revenue > 0 AND roas >= median_roas),
    shares AS (
        SELECT ((SELECT coalesce(sum(total_spend), 0) FROM segments WHERE is_flagged)
                - sum(total_spend) OVER capped + total_spend)::DOUBLE
               / (sum(total_revenue) OVER () - sum(total_revenue) OVER capped + total_revenue) AS k
        FROM receivers WINDOW capped AS (ORDER BY total_spend / total_revenue, {sql.SEGMENT_KEYS}))
    SELECT *, total_spend + extra_spend AS new_spend FROM (
        SELECT {sql.SEGMENT_KEYS}, total_spend, total_revenue, roas,
               least(total_spend::DOUBLE, (SELECT max(k) FROM shares) * total_revenue) AS extra_spend
        FROM receivers)"""


def optimal_market_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each market's budget to maximize revenue under diminishing returns."""
    return budgets.market_budgets(read_facts(spark, data_dir))
