"""Change tracking between fact loads: correction upserts, snapshot diffs and version history."""

from collections.abc import Sequence
from itertools import islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, max_by, struct

from spendsieve.functions.money import ratio
from spendsieve.functions.periods import month_start
from spendsieve.operators.lookups import join_lookup
from spendsieve.operators.totals import aggregate_roas
from spendsieve.operators.uploads import (
    ARRIVAL_ORDER,
    validate_upload_batches,
    upload_totals,
)
from spendsieve.runtime import create_local_dataframe, materialize
from spendsieve.schema import CHANNEL_DAY_KEYS, MONEY_TYPE, SEGMENT, SEGMENT_DAY_KEYS

# Metrics that channels report late, mapped to the data types of their sums.
LATE_ARRIVING_METRICS = {
    "spend": MONEY_TYPE,
    "revenue": MONEY_TYPE,
    "conversions": "bigint",
}

VERSION_TOTALS = ("total_spend", "total_revenue", "total_conversions")
VERSION_SCHEMA = (
    ", ".join(f"{dimension} string" for dimension in SEGMENT)
    + f", from_upload_id bigint, to_upload_id bigint, total_spend {MONEY_TYPE}, total_revenue {MONEY_TYPE}"
    + ", total_conversions bigint"
)


def upsert_corrections(facts: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert corrections into the facts, replacing all rows for each corrected date and segment.

    Facts have no row-level key that an export could reference, so a correction replaces its whole group.
    """
    unchanged_facts = join_lookup(
        facts,
        corrections.select(*SEGMENT_DAY_KEYS).distinct(),
        SEGMENT_DAY_KEYS,
        "left_anti",
    )
    return corrections.unionByName(unchanged_facts, allowMissingColumns=True)


def monthly_totals(facts: DataFrame) -> DataFrame:
    """Aggregate by segment and month. ``refreshed`` is true if any row came from an upserted correction."""
    is_correction = (
        "feed_line_no IS NOT NULL" if "feed_line_no" in facts.columns else "false"
    )
    totals = aggregate_roas(
        facts,
        [*SEGMENT, month_start().alias("month_start")],
        expr("sum(conversions) AS total_conversions"),
        expr(f"bool_or({is_correction}) AS refreshed"),
    )
    return totals.select(*SEGMENT, "month_start", *VERSION_TOTALS, "roas", "refreshed")


def latest_load_diff(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the date-segment groups added, removed or restated between the two latest accepted uploads.

    Uploads are validated lazily, newest first, so the older part of the archive is never read.
    """
    load_totals = (
        batch.totals.filter(col("upload_id") == upload_id)
        for batch in validate_upload_batches(
            uploads, lines, SEGMENT_DAY_KEYS, at_once=3, newest_first=True
        )
        for upload_id in batch.accepted
    )
    latest_totals = list(islice(load_totals, 2))
    while len(latest_totals) < 2:
        latest_totals.append(upload_totals(uploads, lines, SEGMENT_DAY_KEYS).limit(0))

    metrics = ("rows", "spend", "revenue", "conversions")
    new_totals, old_totals = (
        totals.selectExpr(
            *SEGMENT_DAY_KEYS,
            *(f"total_{metric} AS {prefix}_{metric}" for metric in metrics),
        )
        for prefix, totals in zip(("new", "old"), latest_totals)
    )
    has_changed = " OR ".join(f"old_{metric} != new_{metric}" for metric in metrics)
    change_type = f"""CASE WHEN old_rows IS NULL THEN 'added' WHEN new_rows IS NULL THEN 'removed'
                      WHEN {has_changed} THEN 'restated' END"""
    return (
        old_totals.join(new_totals, list(SEGMENT_DAY_KEYS), "full")
        .selectExpr(
            *SEGMENT_DAY_KEYS,
            f"{change_type} AS change_type",
            *(f"{prefix}_{metric}" for metric in metrics for prefix in ("old", "new")),
        )
        .filter("change_type IS NOT NULL")
    )


def reporting_lag(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the share of final spend, revenue and conversions reported, by channel and days since the event.

    Uses the latest non-empty accepted upload of each UTC day and treats the most recent as final. Each earlier upload
    contributes one observation per channel-day in the final upload, up to its own upload date. Missing days count as
    0. Shares are null when there is no final amount, and exceed 1 when amounts were later corrected downwards.
    """
    totals = materialize(upload_totals(uploads, lines, CHANNEL_DAY_KEYS))
    accepted = (
        totals.groupBy("upload_id")
        .agg(expr("bool_or(overflows) AS refused"))
        .filter("NOT refused")
    )
    uploads_by_day = uploads.join(accepted, "upload_id").groupBy(
        expr("floor(unix_seconds(uploaded_at) / 86400)")
    )
    # Safe to collect: one row per calendar day.
    daily_uploads = sorted(
        uploads_by_day.agg(max_by("upload_id", struct(*ARRIVAL_ORDER))).collect()
    )
    prior_upload_literals = ", ".join(
        f"({day}, {upload_id}L)" for day, upload_id in daily_uploads[:-1]
    )
    prior_uploads_expr = f"inline(CAST(array({prior_upload_literals}) AS array<struct<upload_day: int, upload_id: bigint>>))"

    def alias_metrics(prefix: str) -> list[str]:
        return [
            f"total_{metric} AS {prefix}_{metric}" for metric in LATE_ARRIVING_METRICS
        ]

    final_totals = totals.filter(
        col("upload_id").isin([upload_id for _, upload_id in daily_uploads[-1:]])
    )
    observations = (
        final_totals.selectExpr(
            *CHANNEL_DAY_KEYS, *alias_metrics("final"), prior_uploads_expr
        )
        .withColumn("age_days", expr("upload_day - unix_date(event_date)"))
        .filter("age_days >= 0")
        .join(
            totals.selectExpr(
                "upload_id", *CHANNEL_DAY_KEYS, *alias_metrics("reported")
            ),
            ["upload_id", *CHANNEL_DAY_KEYS],
            "left",
        )
    )
    sum_exprs = (
        expr(
            f"CAST(coalesce(sum({prefix}_{metric}), 0) AS {data_type}) AS {prefix}_{metric}"
        )
        for prefix in ("reported", "final")
        for metric, data_type in LATE_ARRIVING_METRICS.items()
    )
    lag_curve = observations.groupBy("platform", "age_days").agg(
        expr("count(*) AS observations"), *sum_exprs
    )
    return lag_curve.withColumns(
        {
            f"{metric}_share": ratio(f"reported_{metric}", f"final_{metric}")
            for metric in LATE_ARRIVING_METRICS
        }
    )


def update_segment_versions(
    current_versions: DataFrame, totals: DataFrame, upload_ids: Sequence[int]
) -> DataFrame:
    """Apply the segment ``totals`` of new loads to ``current_versions`` as an SCD Type 2 update.

    A version stays open while consecutive loads contain its segment with the same totals, and is closed by the first
    load that does not. Returns both the newly closed versions and those still current after the last load.
    """
    loads = broadcast(
        create_local_dataframe(
            current_versions.sparkSession,
            enumerate(upload_ids, 1),
            "load_no int, upload_id bigint",
        )
    )
    snapshots = (
        totals.join(loads, "upload_id")
        .select(*SEGMENT, *VERSION_TOTALS, "upload_id", "load_no")
        .unionByName(
            current_versions.selectExpr(
                *SEGMENT, *VERSION_TOTALS, "from_upload_id AS upload_id", "0 AS load_no"
            )
        )
    )
    # Gaps and islands: for the same segment and totals, load number minus row number identifies a consecutive run.
    row_number = F.row_number().over(
        Window.partitionBy(*SEGMENT, *VERSION_TOTALS).orderBy("load_no")
    )
    return (
        snapshots.withColumn("run", col("load_no") - row_number)
        .groupBy(*SEGMENT, *VERSION_TOTALS, "run")
        .agg(
            expr("min_by(upload_id, load_no) AS from_upload_id"),
            expr("max(load_no) + 1 AS load_no"),
        )
        .join(loads, "load_no", "left")
        .selectExpr(
            *SEGMENT, "from_upload_id", "upload_id AS to_upload_id", *VERSION_TOTALS
        )
    )
