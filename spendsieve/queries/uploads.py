"""Queries over uploaded files: parsed rows, load status and changes between loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spendsieve.operators import changes, cleaning, uploads
from spendsieve.plans.merging import SegmentHistory
from spendsieve.queries import sql_parts as sql
from spendsieve.runtime import new_scratch_path
from spendsieve.schema import FIELDS
from spendsieve.sources.datasets import read_upload_lines, read_uploads
from spendsieve.sources.fact_table import FactTable
from spendsieve.sources.landing import land_archive
from spendsieve.sources.snapshots import SnapshotTable
from spendsieve.streaming import uploads as arrivals


def _read_archive(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_uploads(spark, data_dir), read_upload_lines(spark, data_dir)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lines of all feed uploads into raw fields, mapping columns by each file's header."""
    return uploads.parse_lines(*_read_archive(spark, data_dir))


CSV_SCAN_SQL = f"WITH {sql.UPLOAD_CTES} SELECT * FROM scanned"


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uploads rejected for an invalid header, with their missing columns and rejected line counts."""
    return uploads.find_invalid_headers(*_read_archive(spark, data_dir))


REQUIRE_COLUMNS_SQL = f"""
    WITH {sql.UPLOAD_CTES}
    SELECT upload_id, object_key, array_to_string(absent, ',') AS missing_columns, count(line_no) AS lines_held_back
    FROM verdicts LEFT JOIN upload_lines USING (upload_id) WHERE status = 'bad_header' GROUP BY 1, 2, absent"""


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values that pass cleaning but overflow a fact table column, causing the whole upload to be rejected."""
    return cleaning.violations(csv_scan(spark, data_dir))


CONSTRAINT_VIOLATIONS_SQL = f"""
    WITH {sql.UPLOAD_CTES}
    SELECT upload_id, line_no, field AS column_name, txt AS bad_value
    FROM cells SEMI JOIN kept USING (upload_id, line_no) WHERE NOT fits"""


def upload_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's load status and the ID of the upload that was live after it was processed."""
    return uploads.ledger(*_read_archive(spark, data_dir))


UPLOAD_LEDGER_SQL = f"""
    WITH {sql.UPLOAD_CTES},
    counts AS (
        SELECT upload_id, count(line_no) AS rows_seen, count(line_no) FILTER (reject_reason IS NULL) AS rows_kept,
               min(event_date) FILTER (reject_reason IS NULL) AS first_date,
               max(event_date) FILTER (reject_reason IS NULL) AS last_date
        FROM verdicts LEFT JOIN assessed USING (upload_id) WHERE status IN ('overflow', 'loaded') GROUP BY 1)
    SELECT upload_id, status, if(status = 'bad_header', array_to_string(absent, ','), NULL) AS missing_columns,
           rows_seen, rows_kept, first_date, last_date,
           last_value(if(status = 'loaded', upload_id, NULL) IGNORE NULLS) OVER (ORDER BY uploaded_at, upload_id)
           AS live_upload_id
    FROM verdicts LEFT JOIN counts USING (upload_id)"""


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date-segment groups that the latest load added, removed or restated."""
    return changes.latest_load_diff(*_read_archive(spark, data_dir))


def _snapshot_totals_sql(prefix: str, load_offset: int) -> str:
    return f"""(
        SELECT event_date, {sql.SEGMENT_KEYS}, count(*) AS {prefix}_rows, sum(ad_spend) AS {prefix}_spend,
               sum(revenue) AS {prefix}_revenue, sum(conversions)::BIGINT AS {prefix}_conversions
        FROM kept JOIN loads USING (upload_id) WHERE load_no = last_no - {load_offset} GROUP BY ALL)"""


SNAPSHOT_DIFF_SQL = f"""
    WITH {sql.UPLOAD_CTES}
    SELECT event_date, {sql.SEGMENT_KEYS},
           if(old_rows IS NULL, 'added', if(new_rows IS NULL, 'removed', 'restated')) AS change_type,
           old_rows, new_rows, old_spend, new_spend, old_revenue, new_revenue, old_conversions, new_conversions
    FROM {_snapshot_totals_sql("old", 1)} FULL JOIN {_snapshot_totals_sql("new", 0)} USING (event_date, {sql.SEGMENT_KEYS})
    WHERE (old_rows, old_spend, old_revenue, old_conversions)
          IS DISTINCT FROM (new_rows, new_spend, new_revenue, new_conversions)"""


def reporting_lag_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of final results reported by lag in days, to avoid budget cuts based on incomplete data."""
    return changes.reporting_lag(*_read_archive(spark, data_dir))


REPORTING_LAG_CURVE_SQL = f"""
    WITH {sql.UPLOAD_CTES},
    days AS {sql.performance("upload_id, platform, event_date", "kept")},
    daily AS (
        SELECT upload_id, make_timestamp(epoch_us(uploaded_at))::DATE AS upload_day
        FROM verdicts SEMI JOIN days USING (upload_id) WHERE status = 'loaded'
        QUALIFY row_number() OVER (PARTITION BY upload_day ORDER BY uploaded_at DESC, upload_id DESC) = 1),
    curve AS (
        SELECT f.platform, (upload_day - f.event_date)::INTEGER AS age_days, count(*) AS observations,
               coalesce(sum(r.total_spend), 0) AS reported_spend, coalesce(sum(r.total_revenue), 0) AS reported_revenue,
               coalesce(sum(r.total_conversions), 0)::BIGINT AS reported_conversions, sum(f.total_spend) AS final_spend,
               sum(f.total_revenue) AS final_revenue, sum(f.total_conversions)::BIGINT AS final_conversions
        FROM days f JOIN daily d ON d.upload_id != f.upload_id AND f.event_date <= upload_day
        LEFT JOIN days r ON r.upload_id = d.upload_id AND r.platform = f.platform AND r.event_date = f.event_date
        WHERE f.upload_id = (SELECT arg_max(upload_id, upload_day) FROM daily) GROUP BY 1, 2)
    SELECT *, {sql.ratio("reported_spend", "final_spend")} AS spend_share,
           {sql.ratio("reported_revenue", "final_revenue")} AS revenue_share,
           {sql.ratio("reported_conversions", "final_conversions")} AS conversions_share
    FROM curve"""


def segment_version_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge the uploads into a history table of segment totals and return its contents."""
    history_table = SegmentHistory(spark, root or new_scratch_path(spark, "history"))
    history_table.merge(*_read_archive(spark, data_dir))
    return history_table.read()


SEGMENT_VERSION_HISTORY_SQL = f"""
    WITH {sql.UPLOAD_CTES},
    seen AS (
        SELECT *, (total_spend, total_revenue, total_conversions) AS totals
        FROM {sql.performance(f"upload_id, {sql.SEGMENT_KEYS}", "kept")} JOIN loads USING (upload_id)),
    marked AS (
        SELECT *, (lag(load_no) OVER earlier = load_no - 1 AND lag(totals) OVER earlier = totals) IS NOT TRUE AS starts
        FROM seen WINDOW earlier AS (PARTITION BY {sql.SEGMENT_KEYS} ORDER BY load_no)),
    runs AS (
        SELECT {sql.SEGMENT_KEYS}, total_spend, total_revenue, total_conversions, run,
               arg_min(upload_id, load_no) AS from_upload_id, max(load_no) + 1 AS next_no
        FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY {sql.SEGMENT_KEYS} ORDER BY load_no) AS run FROM marked)
        GROUP BY ALL)
    SELECT {sql.SEGMENT_KEYS}, from_upload_id, upload_id AS to_upload_id, total_spend, total_revenue, total_conversions
    FROM runs LEFT JOIN loads ON load_no = next_no"""


def refresh_on_arrival(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild and return the fact table by streaming the archived uploads through the landing directory."""
    root = root or new_scratch_path(spark, "arrivals")
    fact_table = FactTable(spark, f"{root}/facts")
    ledger_table = SnapshotTable(spark, f"{root}/ledger")
    land_archive(*_read_archive(spark, data_dir), f"{root}/landing")
    arrivals.refresh_on_arrival(
        f"{root}/landing", fact_table, ledger_table, f"{root}/checkpoint"
    ).awaitTermination()
    snapshot = fact_table.snapshot()
    return fact_table.read(snapshot).select(
        "id",
        lit(snapshot.note.get("upload_id")).cast("long").alias("upload_id"),
        *FIELDS,
    )


REFRESH_ON_ARRIVAL_SQL = f"""
    WITH {sql.UPLOAD_CTES}
    SELECT row_number() OVER (ORDER BY line_no) AS id, upload_id, {sql.FIELDS}
    FROM kept JOIN loads USING (upload_id) WHERE load_no = last_no"""


def stream_kpis_per_upload(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the KPI history from the archive, with one row per accepted upload."""
    root = root or new_scratch_path(spark, "figures")
    history_table = SnapshotTable(spark, f"{root}/history")
    land_archive(*_read_archive(spark, data_dir), f"{root}/landing")
    arrivals.track_upload_kpis(
        f"{root}/landing", history_table, f"{root}/checkpoint"
    ).awaitTermination()
    return history_table.read()


STREAM_KPIS_PER_UPLOAD_SQL = f"""
    WITH {sql.UPLOAD_CTES}
    SELECT * EXCLUDE (median_spend, p25_roas) FROM (
        SELECT upload_id, load_no, coalesce(max(row_count), 0) AS rows_loaded,
               {sql.PORTFOLIO_METRICS}, {sql.WASTE_METRICS}
        FROM loads LEFT JOIN {sql.segments_with_flag("kept", "upload_id")} USING (upload_id)
        LEFT JOIN (SELECT upload_id, count(*) AS row_count FROM kept GROUP BY 1) USING (upload_id)
        GROUP BY 1, 2)"""
