"""Data quality checks on the fact table."""

from pyspark.sql import DataFrame, SparkSession

from spendsieve.operators import quality
from spendsieve.queries import sql_parts as sql
from spendsieve.sources.datasets import read_facts


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the facts: row count, date coverage, segment count, exact duplicates and duplicate date-segment keys."""
    return quality.profile(read_facts(spark, data_dir))


DATASET_PROFILE_SQL = f"""
    SELECT count(*) AS row_count, count(DISTINCT ({sql.SEGMENT_KEYS})) AS segments, min(event_date) AS first_date,
           max(event_date) AS last_date, count(DISTINCT event_date) AS active_days,
           coalesce(last_date - first_date + 1 - active_days, 0) AS idle_days,
           count(*) - count(DISTINCT ({sql.FIELDS})) AS duplicate_rows,
           (SELECT count(*) FROM (SELECT 1 FROM ad_performance GROUP BY event_date, {sql.SEGMENT_KEYS} HAVING count(*) > 1))
           AS repeated_keys
    FROM ad_performance"""


def repeated_segment_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate date-segment keys, with the spend that exact duplicates may double-count."""
    return quality.repeated_segment_days(read_facts(spark, data_dir))


REPEATED_SEGMENT_DAYS_SQL = f"""
    SELECT event_date, {sql.SEGMENT_KEYS}, count(*) AS row_count, count(*) FILTER (copy_no = 1) AS distinct_rows,
           sum(ad_spend) AS total_spend, coalesce(sum(ad_spend) FILTER (copy_no > 1), 0) AS duplicate_spend
    FROM (SELECT *, row_number() OVER (PARTITION BY {sql.FIELDS}) AS copy_no FROM ad_performance)
    GROUP BY event_date, {sql.SEGMENT_KEYS} HAVING count(*) > 1"""


def stored_ratio_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored ratios that are inconsistent with their base metrics, by channel and month."""
    return quality.ratio_audit(read_facts(spark, data_dir))


def _drift_sql(ratio_col: str, numerator: str, denominator: str) -> str:
    return f"""CASE WHEN {denominator} = 0 THEN {ratio_col} > 0
                    ELSE {ratio_col}::DECIMAL(24,4) * {denominator} NOT BETWEEN 0.98 * {numerator} AND 1.02 * {numerator}
               END AS {ratio_col}_off"""


STORED_RATIO_AUDIT_SQL = f"""
    SELECT platform, date_trunc('month', event_date)::DATE AS month_start, count(*) AS row_count,
           count(*) FILTER (ctr_off) AS ctr_drifts, count(*) FILTER (cpc_off) AS cpc_drifts,
           count(*) FILTER (cpa_off) AS cpa_drifts, count(*) FILTER (roas_off) AS roas_drifts,
           count(*) FILTER (any_off) AS drifting_rows, coalesce(sum(ad_spend) FILTER (any_off), 0) AS drifting_spend
    FROM (SELECT *, {_drift_sql("ctr", "clicks", "impressions")}, {_drift_sql("cpc", "ad_spend", "clicks")},
                 {_drift_sql("cpa", "ad_spend", "conversions")}, {_drift_sql("roas", "revenue", "ad_spend")},
                 ctr_off OR cpc_off OR cpa_off OR roas_off AS any_off
          FROM ad_performance)
    GROUP BY 1, 2"""


def dimension_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension values that differ only in case, whitespace or Unicode form, and so split a segment's spend."""
    return quality.spelling_variants(read_facts(spark, data_dir))


DIMENSION_SPELLING_VARIANTS_SQL = f"""
    SELECT dimension, spelling, first_value(spelling) OVER (alike ORDER BY row_count DESC, spelling) AS main_spelling,
           row_count, total_spend
    FROM (SELECT dimension, spelling, count(*) AS row_count, sum(ad_spend) AS total_spend
          FROM (UNPIVOT ad_performance ON {sql.SEGMENT_KEYS} INTO NAME dimension VALUE spelling) GROUP BY 1, 2)
    WINDOW alike AS (
        PARTITION BY dimension, trim(regexp_replace(lower(nfc_normalize(spelling)), '{sql.WHITESPACE_PATTERN}+', ' ', 'g')))
    QUALIFY count(*) OVER alike > 1"""
