"""Split documents into contiguous shards of roughly equal byte size.

Documents are range-partitioned and sorted, and each partition computes a running total of its sizes. The partition
totals, one small record each, convert these local sums into global prefix sums, which are split at evenly spaced
boundaries. No task processes more than one range.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length, spark_partition_id, xxhash64

from spendsieve.llm.corpus import temp_column_name, text_or_empty
from spendsieve.llm.tasks import map_partitions
from spendsieve.runtime import materialize, shuffle_partitions


def _lookup_by_index(values: Sequence[int], index: Column) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")[index]


def _with_partition_running_totals(
    sorted_df: DataFrame, row_col: str, end_col: str
) -> DataFrame:
    """Add the row index and the inclusive running total of ``size`` within each partition."""
    size_index = sorted_df.columns.index("size")

    def add_running_totals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_count = total = 0
        for batch in batches:
            sizes = batch.column(size_index).to_numpy()
            indexed_batch = batch.append_column(
                row_col, pa.array(row_count + np.arange(len(sizes)))
            )
            yield indexed_batch.append_column(
                end_col, pa.array(total + np.cumsum(sizes))
            )
            row_count = row_count + len(sizes)
            total = total + sizes.sum()

    # Use placeholder names: columns are matched by position, and Spark would fail here on a name containing a dot.
    renamed_df = sorted_df.toDF(
        *(f"c{index}" for index in range(len(sorted_df.columns)))
    )
    return map_partitions(
        renamed_df,
        add_running_totals,
        sorted_df.schema[:].add(row_col, "long").add(end_col, "long"),
    )


def assign_shards(
    docs: DataFrame, num_shards: int, order_by: Sequence[Column | str] = ("doc_id",)
) -> DataFrame:
    """Add ``size``, ``shard`` (zero-based) and ``slot`` (zero-based, consecutive position within the shard).

    A document's size is its UTF-8 byte length plus 1 for a separator, so null or empty text has size 1. Reading by
    shard and slot yields the documents sorted by ``order_by``, with nulls first and a text hash as the tiebreaker.
    Each document is assigned to the shard containing its midpoint, so a shard's size differs from the mean by at most
    the size of the largest document. Texts are never split, so one larger than a shard can leave other shards empty.
    Duplicate rows and identical texts each get their own slot. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    origin_col, part_col, row_col, end_col = (
        temp_column_name(docs, name) for name in ("origin", "part", "row", "end")
    )
    num_partitions = shuffle_partitions(docs.sparkSession)

    # Sort by input partition id last to limit skew, so that many identical rows can still be split across ranges.
    sort_keys = [*order_by, xxhash64("text"), origin_col]
    sized_df = docs.withColumns(
        {
            "size": octet_length(text_or_empty()).cast("long") + 1,
            origin_col: spark_partition_id(),
        }
    )
    sorted_df = (
        sized_df.repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop(origin_col)
    )
    cumsum_df = materialize(
        _with_partition_running_totals(sorted_df, row_col, end_col).withColumn(
            part_col, spark_partition_id()
        )
    )

    counts = [0] * num_partitions
    totals = [0] * num_partitions
    for partition_id, count, total in (
        cumsum_df.groupBy(part_col).agg(F.count("*"), F.sum("size")).collect()
    ):
        counts[partition_id], totals[partition_id] = count, total
    global_row = _lookup_by_index(
        list(accumulate(counts, initial=0)), col(part_col)
    ) + col(row_col)
    global_end = _lookup_by_index(
        list(accumulate(totals, initial=0)), col(part_col)
    ) + col(end_col)
    shard_id = expr(
        f"int(cast(2 * {end_col} - size AS decimal(20, 0)) * {num_shards} div {2 * max(sum(totals), 1)})"
    )
    sharded_df = cumsum_df.withColumns(
        {row_col: global_row, end_col: global_end}
    ).withColumn("shard", shard_id)

    first_rows = dict(sharded_df.groupBy("shard").agg(F.min(row_col)).collect())
    first_row = _lookup_by_index(
        [first_rows.get(shard, 0) for shard in range(num_shards)], col("shard")
    )
    return sharded_df.withColumn("slot", col(row_col) - first_row).drop(
        part_col, row_col, end_col
    )


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    order_by: Sequence[Column | str] = ("doc_id",),
) -> None:
    """Write each shard as Parquet under ``path/shard=N``. Reading the files in name order yields rows in slot order."""
    sharded_df = assign_shards(docs, num_shards, order_by)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
