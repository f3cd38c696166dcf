"""Fact table storage."""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from spendsieve.runtime import observe_metrics
from spendsieve.schema import FACT_SCHEMA
from spendsieve.scope import Scope
from spendsieve.sources.snapshots import CommitMetadata, Snapshot, SnapshotTable


def last_id(snapshot: Snapshot) -> int:
    """Return the high-water mark of a fact table snapshot: an upper bound on its ids."""
    return snapshot.note.get("last_id", 0)


class FactTable(SnapshotTable):
    """A fact table partitioned by month and sorted by channel and date.

    Date filters prune partitions, channel filters skip row groups, and corrections rewrite only the affected months.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            spark,
            root,
            partition_by="trunc(event_date, 'month')",
            sort_by=("platform", "event_date"),
        )

    def create(self, schema: StructType | str = FACT_SCHEMA) -> Snapshot:
        return super().create(schema)

    def reset(self, schema: StructType | str = FACT_SCHEMA) -> Snapshot:
        return super().reset(schema)

    def _write(self, df: DataFrame, note: CommitMetadata | None) -> Snapshot:
        """Write the rows and record the maximum id, so a merge can assign new ids without scanning existing data."""
        observed_df, get_metrics = observe_metrics(
            df, expr("coalesce(max(id), 0) AS last_id")
        )
        staged = super()._write(observed_df, note)
        return replace(staged, note=staged.note | get_metrics())

    def commit(
        self, staged: Snapshot, base: Snapshot | None = None, keep: Collection[str] = ()
    ) -> Snapshot:
        max_id = max(last_id(staged), last_id(base) if keep else 0)
        return super().commit(
            replace(staged, note=staged.note | {"last_id": max_id}), base, keep
        )

    def read_scope(self, scope: Scope) -> DataFrame:
        """Read the facts in ``scope``, pruning partitions outside its date range."""
        start_month = scope.start_date.replace(day=1).isoformat()
        end_date = scope.end_date.isoformat()
        return scope.apply(
            self.read(partitions=lambda month: start_month <= month <= end_date)
        )
