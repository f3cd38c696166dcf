"""Incrementally update reports from an append-only stream of facts.

There is no watermark because results can be restated months later and no row may be dropped. Channel state is small
enough to retain indefinitely. Segment totals are not, so they are kept in the output table instead of the state store.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from spendsieve.operators.catalog import CHANNEL_WEEK, CHANNEL_REPORT
from spendsieve.operators.totals import daily_totals, performance, weekly_totals
from spendsieve.operators.trends import with_rolling_roas, with_weekly_change
from spendsieve.operators.waste import waste_metrics
from spendsieve.plans.merging import SegmentTotals
from spendsieve.runtime import materialize
from spendsieve.schema import CHANNEL_DAY_KEYS, SEGMENT
from spendsieve.sources.snapshots import SnapshotTable
from spendsieve.streaming.runner import MicroBatch, start

# Map-side aggregation reduces batches to channel-day totals, so a few state partitions suffice at any input size.
CHANNEL_STATE_PARTITIONS = 2


def track_channels(
    facts: DataFrame, report: SnapshotTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Publish each channel's totals, ROAS, CPA and latest event date after every micro-batch."""
    last_date = expr("max(event_date) AS last_date")
    totals = performance(facts, ["platform"], last_date).select(
        *CHANNEL_REPORT.columns, "last_date"
    )
    report.create(totals.schema)

    def overwrite_report(batch_df: DataFrame, batch: MicroBatch) -> None:
        report.replace(batch_df, batch.note)

    return start(
        totals,
        overwrite_report,
        checkpoint,
        every,
        "complete",
        CHANNEL_STATE_PARTITIONS,
    )


def _track_series(
    totals: DataFrame,
    keys: Sequence[str],
    with_trend: Callable[[DataFrame], DataFrame],
    report: SnapshotTable,
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Upsert each micro-batch's changed totals and recompute the trend columns, propagating changes to later periods.

    The stream emits full totals rather than deltas, so the write is idempotent.
    """
    report.create(with_trend(totals).schema)

    def upsert_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        changed_df = materialize(batch_df)
        unchanged_df = (
            report.read()
            .join(changed_df, list(keys), "left_anti")
            .select(*changed_df.columns)
        )
        report.replace(with_trend(unchanged_df.unionByName(changed_df)), batch.note)

    return start(
        totals, upsert_batch, checkpoint, every, "update", CHANNEL_STATE_PARTITIONS
    )


def track_rolling_roas(
    facts: DataFrame, report: SnapshotTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the rolling seven-day ROAS report. A late-arriving row updates its own day and the next six."""
    return _track_series(
        daily_totals(facts),
        CHANNEL_DAY_KEYS,
        with_rolling_roas,
        report,
        checkpoint,
        every,
    )


def track_weekly_change(
    facts: DataFrame, report: SnapshotTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the week-over-week report. A late-arriving row updates its own week and the next week with data."""
    return _track_series(
        weekly_totals(facts),
        CHANNEL_WEEK,
        with_weekly_change,
        report,
        checkpoint,
        every,
    )


def track_flagged_segments(
    facts: DataFrame,
    segments: SegmentTotals,
    figures: SnapshotTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch into the segment totals, and append the flagged count and wasted spend to ``figures``."""
    segments.create()

    def upsert_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        if not batch.is_in(segments.snapshot()):
            segments.add(batch_df, batch.note)
        metrics_df = segments.flagged().select(
            expr(f"{batch.batch_id}L AS batch_id"), *waste_metrics()
        )
        batch.append_once(figures, metrics_df)

    return start(
        facts.select(*SEGMENT, "ad_spend", "revenue", "event_date"),
        upsert_batch,
        checkpoint,
        every,
    )
