"""Read directories as streams and start streaming queries that write micro-batches to snapshot tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spendsieve.runtime import planned_with
from spendsieve.sources.snapshots import CommitMetadata, Snapshot, SnapshotTable

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch identifier. Spark replays a batch after a crash, so each table records its last committed batch."""

    stream_id: str
    batch_id: int

    @property
    def note(self) -> CommitMetadata:
        return {"stream_id": self.stream_id, "batch_id": self.batch_id}

    def is_in(self, snapshot: Snapshot) -> bool:
        """Return whether this batch has already been committed to the table."""
        if "stream_id" not in snapshot.note:
            return False
        if snapshot.note["stream_id"] != self.stream_id:
            raise RuntimeError(
                "the table was written from another checkpoint; going on would count rows twice"
            )
        return snapshot.note["batch_id"] >= self.batch_id

    def append_once(self, table: SnapshotTable, df: DataFrame) -> None:
        if not self.is_in(table.snapshot()):
            table.append(df, self.note)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read Parquet files arriving in a directory or its subdirectories as a stream."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def start(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, MicroBatch], None],
    checkpoint: str,
    every: str | None = None,
    output_mode: str = "append",
    state_partitions: int | None = None,
    state_store: str | None = None,
) -> StreamingQuery:
    """Run ``on_batch`` at trigger interval ``every`` (e.g. ``"1 minute"``). If unset, process available data and stop.

    ``state_partitions`` and ``state_store`` default to the session's settings and are fixed when the query first starts.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        on_batch(
            batch_df,
            MicroBatch(
                spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
            ),
        )

    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    conf_overrides = {
        _PARTITIONS_SETTING: state_partitions,
        STATE_STORE_SETTING: state_store,
    }
    with planned_with(
        spark,
        {
            name: str(value)
            for name, value in conf_overrides.items()
            if value is not None
        },
    ):
        return writer.start()
