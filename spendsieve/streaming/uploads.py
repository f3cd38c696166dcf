"""Streaming jobs for uploads in a landing directory. Each upload is a full export that supersedes the previous one."""

import logging
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from spendsieve.errors import LoadRefused
from spendsieve.operators.cleaning import kept_rows
from spendsieve.operators.dashboard import headline_metrics, zero_fill_metrics
from spendsieve.operators.totals import aggregate_roas
from spendsieve.operators.uploads import LOADED, is_feed
from spendsieve.operators.waste import with_flag
from spendsieve.plans.loading import StagedLoad, stage_load
from spendsieve.runtime import (
    run_in_parallel,
    create_local_dataframe,
    materialize_with_metrics,
)
from spendsieve.schema import MONEY_TYPE, SEGMENT
from spendsieve.sources.csv_feed import read_csv_upload
from spendsieve.sources.fact_table import FactTable
from spendsieve.sources.landing import NOTIFICATION_ORDER, read_notifications
from spendsieve.sources.snapshots import SnapshotTable
from spendsieve.streaming.runner import MicroBatch, start

log = logging.getLogger(__name__)

UPLOAD_BATCH_SIZE = 16
SUPERSEDED = "superseded"

_LOAD_REPORT_FIELDS = (
    "rows_seen",
    "rows_kept",
    "rows_dropped",
    "rows_flagged",
    "first_date",
    "last_date",
)
LEDGER_SCHEMA = (
    "upload_id bigint, object_key string, uploaded_micros bigint, status string, reason string, rows_seen bigint, "
    "rows_kept bigint, rows_dropped bigint, rows_flagged bigint, first_date date, last_date date"
)
KPI_SCHEMA = (
    f"upload_id bigint, load_no bigint, rows_loaded bigint, total_spend {MONEY_TYPE}, total_revenue {MONEY_TYPE}, "
    f"blended_roas double, flagged_segments bigint, total_wasted_spend {MONEY_TYPE}"
)


def _arrival_key(upload: Row) -> list[int]:
    return [upload[key] for key in NOTIFICATION_ORDER]


def _iter_new_upload_batches(
    notifications: DataFrame, processed: SnapshotTable
) -> Iterator[Sequence[Row]]:
    """Iterate over batches of deduplicated feed uploads not yet recorded in ``processed``, in arrival order."""
    new_uploads = (
        notifications.filter(is_feed())
        .dropDuplicates(["upload_id"])
        .join(processed.read(), "upload_id", "left_anti")
    )
    return batched(
        new_uploads.orderBy(*NOTIFICATION_ORDER).toLocalIterator(), UPLOAD_BATCH_SIZE
    )


def _try_staging(table: FactTable, upload: Row) -> StagedLoad | LoadRefused:
    try:
        return stage_load(read_csv_upload(table.spark, upload.location), table)
    except LoadRefused as error:
        log.warning("refused %s: %s", upload.object_key, error)
        return error


def _load_uploads(
    uploads: Sequence[Row], table: FactTable, ledger: SnapshotTable
) -> None:
    """Stage uploads in parallel, commit them sequentially in arrival order, and record each result in the ledger.

    Both tables store the arrival key of their latest loaded upload in commit metadata. If the job fails between the
    fact table and ledger commits, a rerun completes the ledger without loading any upload twice.
    """
    latest_arrival = ledger.snapshot().note.get("arrival", [])
    entries = []
    for upload, result in zip(
        uploads, run_in_parallel(table.spark, partial(_try_staging, table), uploads)
    ):
        upload_fields = (upload.upload_id, upload.object_key, upload.uploaded_micros)
        if isinstance(result, LoadRefused):
            entries.append(
                (
                    *upload_fields,
                    result.status,
                    str(result),
                    *(None for _ in _LOAD_REPORT_FIELDS),
                )
            )
            continue
        arrival = _arrival_key(upload)
        status = LOADED if arrival > latest_arrival else SUPERSEDED
        if status == LOADED and arrival > table.snapshot().note.get("arrival", []):
            result.commit({"upload_id": upload.upload_id, "arrival": arrival})
        latest_arrival = max(latest_arrival, arrival)
        entries.append(
            (
                *upload_fields,
                status,
                None,
                *(getattr(result.report, name) for name in _LOAD_REPORT_FIELDS),
            )
        )
    ledger.append(
        create_local_dataframe(table.spark, entries, LEDGER_SCHEMA).coalesce(1),
        {"arrival": latest_arrival},
    )


def refresh_on_arrival(
    landing_dir: str,
    table: FactTable,
    ledger: SnapshotTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Overwrite the fact table with each new feed. Rejected uploads are recorded in the ledger and skipped.

    An upload notified after a newer one has loaded is marked as superseded, so stale data never overwrites newer data.
    """
    table.create()
    ledger.create(LEDGER_SCHEMA)

    def process_batch(notifications: DataFrame, _: MicroBatch) -> None:
        for uploads in _iter_new_upload_batches(notifications, ledger):
            _load_uploads(uploads, table, ledger)

    return start(
        read_notifications(table.spark, landing_dir), process_batch, checkpoint, every
    )


def _aggregate_upload_if_valid(spark: SparkSession, upload: Row) -> DataFrame | None:
    """Aggregate an upload's ROAS by segment, or return None if a load would reject it."""
    has_overflow = expr("bool_or(overflows) AS overflows")
    try:
        valid_df = kept_rows(read_csv_upload(spark, upload.location), "overflows")
        totals = aggregate_roas(
            valid_df, SEGMENT, expr("count(*) AS row_count"), has_overflow
        )
        segments, metrics = materialize_with_metrics(totals, has_overflow)
    except LoadRefused:
        return None
    return (
        None
        if metrics["overflows"]
        else segments.selectExpr("*", f"{upload.upload_id}L AS upload_id")
    )


def _append_kpis(uploads: Sequence[Row], history: SnapshotTable) -> None:
    """Append KPIs for the uploads that a load would commit, skipping rejected and superseded ones."""
    spark = history.spark
    snapshot = history.snapshot()
    group_keys = ["upload_id"]
    newer_uploads = [
        upload
        for upload in uploads
        if _arrival_key(upload) > snapshot.note.get("arrival", [])
    ]
    results = run_in_parallel(
        spark, partial(_aggregate_upload_if_valid, spark), newer_uploads
    )
    accepted = {
        upload: segments
        for upload, segments in zip(newer_uploads, results)
        if segments is not None
    }
    if not accepted:
        return
    previous_load_count = snapshot.note.get("loads", 0)
    numbered_uploads = enumerate(
        (upload.upload_id for upload in accepted), previous_load_count + 1
    )
    loads_df = create_local_dataframe(
        spark, numbered_uploads, "load_no bigint, upload_id bigint"
    )
    flagged_df = with_flag(reduce(DataFrame.unionByName, accepted.values()), group_keys)
    kpis_df = zero_fill_metrics(
        loads_df,
        headline_metrics(flagged_df, group_keys, expr("sum(row_count) AS rows_loaded")),
        group_keys,
    )
    commit_metadata = {
        "loads": previous_load_count + len(accepted),
        "arrival": max(map(_arrival_key, accepted)),
    }
    history.append(
        kpis_df.select(history.read(snapshot).columns).orderBy("load_no"),
        commit_metadata,
    )


def track_upload_kpis(
    landing_dir: str, history: SnapshotTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append the dashboard KPIs to ``history`` for every upload that a load would accept."""
    history.create(KPI_SCHEMA)

    def process_batch(notifications: DataFrame, _: MicroBatch) -> None:
        for uploads in _iter_new_upload_batches(notifications, history):
            _append_kpis(uploads, history)

    return start(
        read_notifications(history.spark, landing_dir), process_batch, checkpoint, every
    )
