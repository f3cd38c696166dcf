"""Queries that return the output of each cleaning step on the raw feed."""

from pyspark.sql import DataFrame, SparkSession

from spendsieve.errors import ValueOverflow
from spendsieve.operators import cleaning
from spendsieve.plans.loading import numbered_facts, quarantine, validated_rows
from spendsieve.queries import sql_parts as sql
from spendsieve.runtime import create_local_dataframe, new_scratch_path
from spendsieve.schema import FACT_SCHEMA
from spendsieve.sources.datasets import read_feed


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and cast the fields of every feed row. Unparseable or out-of-range values become null."""
    return cleaning.coerce_types(read_feed(spark, data_dir))


COERCE_TYPES_SQL = (
    f"WITH {sql.cleaning_ctes()} SELECT line_no, {sql.FIELDS} FROM assessed"
)


def _valid_rows_sql(max_reject_code: int) -> str:
    return f"""
    WITH {sql.cleaning_ctes()}
    SELECT * FROM ad_feed WHERE line_no NOT IN (SELECT line_no FROM cells WHERE fault <= {max_reject_code})"""


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with no null or blank fields."""
    return cleaning.drop_invalid_rows(read_feed(spark, data_dir), "missing")


DROP_INCOMPLETE_SQL = _valid_rows_sql(1)


def drop_unparseable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete raw rows whose date and metrics all parse."""
    return cleaning.drop_invalid_rows(read_feed(spark, data_dir), "unparseable")


DROP_UNPARSEABLE_SQL = _valid_rows_sql(2)


def drop_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete, parseable raw rows with no negative metrics."""
    return cleaning.drop_invalid_rows(read_feed(spark, data_dir), "negative")


DROP_NEGATIVE_SQL = _valid_rows_sql(3)


def clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows, typed and flagged for ratio mismatches. Rows with an overflowing value are dropped."""
    return cleaning.in_range_rows(read_feed(spark, data_dir), "is_flagged")


CLEAN_FEED_SQL = f"WITH {sql.cleaning_ctes()} SELECT line_no, {sql.FIELDS}, is_flagged FROM kept WHERE NOT overflows"


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows a load would write: all valid rows, or none if any value overflows the fact table schema."""
    feed = read_feed(spark, data_dir)
    try:
        return validated_rows(feed)[0]
    except ValueOverflow:
        return cleaning.kept_rows(feed).filter("false")


ENFORCE_CONSTRAINTS_SQL = f"WITH {sql.LOADED_FEED_CTES} SELECT * FROM loaded"


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows a load would write, with their ids and this run's timestamp as the load time."""
    try:
        return numbered_facts(read_feed(spark, data_dir))[0]
    except ValueOverflow:
        return create_local_dataframe(spark, [], FACT_SCHEMA)


def feed_rejects(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine the rejected rows and return the reject reason and invalid field for each."""
    quarantined = quarantine(
        read_feed(spark, data_dir), root or new_scratch_path(spark, "quarantine")
    )
    return quarantined.select("line_no", "reject_reason", "bad_field", "bad_value")


FEED_REJECTS_SQL = f"""
    WITH {sql.cleaning_ctes()}
    SELECT line_no, ['missing', 'unparseable', 'negative'][fault] AS reject_reason, field AS bad_field, raw AS bad_value
    FROM cells WHERE fault IS NOT NULL QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY fault, place) = 1"""


def reconcile_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each valid row's reported ratios with those recomputed from its base metrics."""
    return cleaning.reconcile_ratios(read_feed(spark, data_dir))


RECONCILE_METRICS_SQL = f"""
    WITH {sql.cleaning_ctes()}
    SELECT line_no, actual_ctr, actual_cpa, actual_roas, ctr_drift, cpa_drift, roas_drift, is_flagged FROM kept"""


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load report: total, valid, rejected (by reason) and flagged row counts, and the date range."""
    return cleaning.summary(read_feed(spark, data_dir))


CLEANING_SUMMARY_SQL = f"""
    WITH {sql.cleaning_ctes()}
    SELECT count(*) AS rows_seen, count(k.line_no) AS rows_kept,
           count(*) FILTER (a.reject_reason = 'missing') AS rows_missing,
           count(*) FILTER (a.reject_reason = 'unparseable') AS rows_unparseable,
           count(*) FILTER (a.reject_reason = 'negative') AS rows_negative,
           count(*) FILTER (is_flagged) AS rows_flagged, min(k.event_date) AS first_date, max(k.event_date) AS last_date
    FROM assessed a LEFT JOIN kept k ON a.line_no = k.line_no"""
