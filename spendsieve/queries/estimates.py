"""Approximate queries and sampling. These have no reference SQL, so the tests check error bounds instead."""

from pyspark.sql import DataFrame, SparkSession

from spendsieve.operators import sketches
from spendsieve.sources.datasets import read_facts


def approx_segment_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the underperformer thresholds per channel and overall."""
    return sketches.estimated_thresholds(read_facts(spark, data_dir))


def approx_underperformers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segments that meet the strict underperformer criteria, using approximate thresholds."""
    return sketches.estimated_strict_cut(read_facts(spark, data_dir))


def approx_active_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of active segments per channel, over the trailing seven days and to date."""
    return sketches.active_segments(read_facts(spark, data_dir))


def approx_roas_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate row-level ROAS quantiles by channel and month, to show the spread that blended ROAS hides."""
    return sketches.roas_quantiles(read_facts(spark, data_dir))


def approx_top_spend_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy hitters: segments that each account for at least 0.2% of total spend."""
    return sketches.top_spenders(read_facts(spark, data_dir))


def dashboard_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of up to 1,000 facts per channel, small enough to ship with the dashboard."""
    return sketches.channel_sample(read_facts(spark, data_dir))
