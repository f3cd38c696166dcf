"""Queries that fit models. Predictive models run as backtests so that their accuracy can be evaluated."""

from pyspark.sql import DataFrame, SparkSession

from spendsieve.models import (
    attribution,
    clusters,
    conversion,
    forecast,
    mix,
    revenue,
    suggestions,
    waste_risk,
)
from spendsieve.queries import sql_parts as sql
from spendsieve.sources.datasets import read_facts


def spend_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elasticity of revenue with respect to spend, per channel and campaign type."""
    return revenue.response_curves(read_facts(spark, data_dir))


SPEND_RESPONSE_CURVES_SQL = f"""
    SELECT platform, campaign_type, count(*) AS row_count, count(DISTINCT (industry, country)) AS segments,
           if(bool_or(varies), sum(x * y) / sum(x * x), NULL) AS elasticity,
           elasticity * sum(revenue) / sum(ad_spend) AS marginal_roas
    FROM (SELECT *, ln(ad_spend) - avg(ln(ad_spend)) OVER segment AS x,
                 ln(revenue) - avg(ln(revenue)) OVER segment AS y,
                 ad_spend > min(ad_spend) OVER segment AS varies
          FROM ad_performance WHERE ad_spend > 0 AND revenue > 0 WINDOW segment AS (PARTITION BY {sql.SEGMENT_KEYS}))
    GROUP BY 1, 2"""


def mix_adjusted_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate effects of channel, campaign type, industry and country on ROAS."""
    return mix.mix_adjusted_roas(read_facts(spark, data_dir))


def revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict revenue for each spend record in the latest 13 weeks."""
    return revenue.revenue_backtest(read_facts(spark, data_dir))


def conversion_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict conversion rates for the segments active in the latest 13 weeks."""
    return conversion.conversion_backtest(read_facts(spark, data_dir))


def next_quarter_waste_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active segment's risk of being a strict underperformer in the latest quarter, from prior data."""
    return waste_risk.waste_risk(read_facts(spark, data_dir))


def channel_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily revenue per channel for the latest four weeks."""
    return forecast.revenue_forecast(read_facts(spark, data_dir))


def segment_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster segments into five performance profiles."""
    return clusters.segment_clusters(read_facts(spark, data_dir))


def media_mix_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incremental revenue per channel and market, accounting for carryover, saturation and seasonality."""
    return attribution.media_mix(read_facts(spark, data_dir))


def untried_segment_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top three untried combinations of channel and campaign type for each market."""
    return suggestions.untried_suggestions(read_facts(spark, data_dir))
