"""Incremental jobs that merge new batches into stored tables, rewriting only the affected partitions."""

from dataclasses import dataclass, replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr, lit
from pyspark.sql.types import StructType

from spendsieve.functions.periods import month_start
from spendsieve.operators.changes import (
    VERSION_SCHEMA,
    update_segment_versions,
    monthly_totals,
    upsert_corrections,
)
from spendsieve.operators.ranking import number_rows
from spendsieve.operators.totals import aggregate_roas
from spendsieve.operators.uploads import validate_upload_batches
from spendsieve.operators.waste import THRESHOLDS, in_cut, thresholds
from spendsieve.plans.loading import LoadReport, validated_rows
from spendsieve.runtime import materialize_with_metrics
from spendsieve.schema import FIELDS, MONEY_TYPE, RATE_TYPE, REPORT_FIELDS, SEGMENT
from spendsieve.sources.fact_table import FactTable, last_id
from spendsieve.sources.snapshots import CommitMetadata, Snapshot, SnapshotTable

UPLOADS_PER_MERGE = 32
SEGMENT_BUCKETS = 16

SEGMENT_TOTALS_SCHEMA = (
    ", ".join(f"{dimension} string" for dimension in SEGMENT)
    + f", total_spend {MONEY_TYPE}, total_revenue {MONEY_TYPE}, last_date date, roas {RATE_TYPE}"
)


@dataclass(frozen=True)
class Corrections:
    """A validated batch of late-arriving and corrected rows, with the affected months and a content hash."""

    rows: DataFrame
    months: list[date]
    fingerprint: int | None
    report: LoadReport

    @classmethod
    def from_feed(cls, raw_feed: DataFrame) -> "Corrections":
        """Clean a raw feed that has a ``line_no``. Raises ``ValueOverflow`` if a valid row overflows a column type."""
        valid_rows, report = validated_rows(raw_feed)
        ((months, fingerprint),) = valid_rows.agg(
            collect_set(month_start()), expr("bit_xor(xxhash64(*))")
        ).collect()
        return cls(
            valid_rows.withColumnRenamed("line_no", "feed_line_no"),
            sorted(months),
            fingerprint,
            report,
        )

    @property
    def partitions(self) -> set[str]:
        return {month.isoformat() for month in self.months}


def merge_corrections(table: FactTable, corrections: Corrections) -> None:
    """Atomically upsert corrections by date and segment, replacing matching groups and inserting new ones.

    Merged rows get new ids and keep their source line number as ``feed_line_no``. Immediately merging the same
    batch again is a no-op.
    """
    base = table.create()
    metadata = {"merged": corrections.fingerprint}
    if not corrections.months or metadata.items() <= base.note.items():
        return
    new_rows = number_rows(corrections.rows, "id", start=last_id(base) + 1).select(
        "id", *FIELDS, lit(datetime.now(UTC)).alias("loaded_at"), "feed_line_no"
    )
    months = corrections.partitions
    merged = upsert_corrections(
        table.read(base, lambda month: month in months), new_rows
    )
    table.replace_partitions(merged, months, base, base.note | metadata)


class MonthlySummary(SnapshotTable):
    """Materialized totals per segment and month."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, partition_by="month_start")

    def rebuild(self, facts: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Recompute the summary from all facts."""
        self.replace(monthly_totals(facts), metadata)

    def update(
        self,
        facts: DataFrame,
        corrections: Corrections,
        metadata: CommitMetadata | None = None,
    ) -> None:
        """Recompute the affected months. Works whether or not ``facts`` already includes the corrections."""
        months = corrections.months
        if not months:
            return
        # The range predicate is pushed down to the scan; the IN filter then drops unaffected months within the range.
        month_literals = [f"DATE '{month}'" for month in months]
        facts_in_range = facts.filter(
            f"event_date >= {month_literals[0]} AND event_date <= last_day({month_literals[-1]})"
        )
        affected_facts = facts_in_range.filter(
            f"trunc(event_date, 'month') IN ({', '.join(month_literals)})"
        )
        unused_columns = set(FIELDS) - set(REPORT_FIELDS)
        totals = monthly_totals(
            upsert_corrections(
                affected_facts.drop("loaded_at", *unused_columns), corrections.rows
            )
        )
        self.replace_partitions(
            totals, corrections.partitions, self.snapshot(), metadata
        )


def merge_and_summarize(
    table: FactTable, summary: MonthlySummary, corrections: Corrections
) -> None:
    """Merge the corrections and update the summary incrementally, or rebuild it if it was already stale."""
    was_current = (
        summary.snapshot().note.get("table_version") == table.snapshot().version
    )
    merge_corrections(table, corrections)
    snapshot = table.snapshot()
    metadata = {"table_version": snapshot.version}
    if was_current:
        summary.update(table.read(snapshot), corrections, metadata)
    else:
        summary.rebuild(table.read(snapshot), metadata)


class SegmentTotals(SnapshotTable):
    """Running totals per segment, hash-bucketed so that new facts rewrite only the affected buckets.

    Any fact can change the strict underperformer thresholds, and therefore any segment's flag, so the thresholds are
    stored in the commit metadata and flags are computed on read. The bucket count is fixed by the first write.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = SEGMENT_BUCKETS):
        self._buckets = (
            SnapshotTable(spark, root).snapshot().note.get("buckets", buckets)
        )
        super().__init__(
            spark,
            root,
            partition_by=f"pmod(xxhash64({', '.join(SEGMENT)}), {self._buckets})",
        )

    def create(self, schema: StructType | str = SEGMENT_TOTALS_SCHEMA) -> Snapshot:
        return super().create(schema)

    def add(self, facts: DataFrame, metadata: CommitMetadata | None = None) -> Snapshot:
        """Add the facts to their segments' totals and recompute the thresholds in the same commit."""
        base = self.create()
        last_date_agg = expr("max(event_date) AS last_date")
        buckets_agg = expr(f"collect_set(string({self._partition_by})) AS buckets")
        batch_totals, metrics = materialize_with_metrics(
            aggregate_roas(facts, SEGMENT, last_date_agg), buckets_agg
        )
        combined = self.read(
            base, lambda bucket: bucket in metrics["buckets"]
        ).unionByName(batch_totals)
        column_mapping = {
            "total_spend": "ad_spend",
            "total_revenue": "revenue",
            "last_date": "event_date",
        }
        staged = self.stage(
            aggregate_roas(
                combined.withColumnsRenamed(column_mapping), SEGMENT, last_date_agg
            )
        )

        unchanged_buckets = base.folders.keys() - set(metrics["buckets"])
        thresholds_df = thresholds(
            self.read(base.followed_by(staged, unchanged_buckets))
        )
        threshold_values = (
            thresholds_df.selectExpr(
                *(f"string({name}) AS {name}" for name in THRESHOLDS)
            )
            .first()
            .asDict()
        )
        return self.commit(
            replace(
                staged,
                note=(metadata or {}) | threshold_values | {"buckets": self._buckets},
            ),
            base,
            unchanged_buckets,
        )

    def flagged(self) -> DataFrame:
        """Return every segment with the current thresholds and ``is_flagged`` marking strict underperformers."""
        snapshot = self.snapshot()
        threshold_cols = {
            name: lit(snapshot.note.get(name)).cast(spec.result_type)
            for name, spec in THRESHOLDS.items()
        }
        return (
            self.read(snapshot)
            .withColumns(threshold_cols)
            .withColumn("is_flagged", in_cut())
        )


class SegmentHistory(SnapshotTable):
    """SCD Type 2 history of segment totals, versioned by upload. Closed versions are never rewritten."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            spark, root, partition_by="if(to_upload_id IS NULL, 'current', 'closed')"
        )

    def merge(
        self, uploads: DataFrame, lines: DataFrame, at_once: int = UPLOADS_PER_MERGE
    ) -> None:
        """Merge the archived uploads after the stored high-water mark, so that reruns are idempotent."""
        base = self.create(VERSION_SCHEMA)
        if base.note:
            uploads = uploads.filter(
                "array(unix_micros(uploaded_at), upload_id)"
                f" > array({base.note['uploaded_micros']}L, {base.note['upload_id']}L)"
            )
        for batch in validate_upload_batches(uploads, lines, SEGMENT, at_once):
            current = self.read(base, lambda partition: partition == "current")
            versions = update_segment_versions(current, batch.totals, batch.accepted)
            base = self.replace_partitions(
                versions, {"current"}, base, batch.last.asDict()
            )
