"""Mix sources to target weights, interleaved so that the weights hold throughout training.

Each source's documents are reshuffled every epoch, concatenated and split into blocks of equal word count. Slot ``i``
of the mix is assigned to the source whose cumulative weight interval contains the fractional part of ``i`` times the
golden ratio. This is a low-discrepancy sequence, so any range of slots deviates from a source's share by only a few
blocks. A source's n-th slot is then joined to its n-th block.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, xxhash64

from spendsieve.llm.arrays import GOLDEN_GAMMA
from spendsieve.llm.corpus import RowKey, choose_row_key, temp_column_name, word_count
from spendsieve.llm.tasks import make_arrow_udf
from spendsieve.operators.lookups import join_lookup
from spendsieve.runtime import create_local_dataframe, materialize, shuffle_partitions

Weights = Mapping[str | None, float] | Sequence[float]

BLOCK_WORDS = 2048
# Targets are computed on the driver from one total per source, so inputs with more sources are rejected.
MAX_SOURCES = 100_000
# Each source is split into this many buckets per shuffle partition, regardless of its share of the corpus.
BUCKETS_PER_TASK = 4
COPIES_PER_RUN = 4096


def allocate_source_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: float
) -> list[Fraction]:
    """Allocate ``total`` by weight. Cap each source at ``max_epochs`` times its size and redistribute the excess."""
    limits = [Fraction(max_epochs) * size for size in sizes]
    shares = [Fraction(weight) for weight in weights]
    targets = [Fraction(0)] * len(sizes)
    remaining = Fraction(total)
    remaining_weight = sum(shares)
    for source in sorted(
        (i for i, share in enumerate(shares) if share),
        key=lambda i: limits[i] / shares[i],
    ):
        targets[source] = min(
            limits[source], remaining * shares[source] / remaining_weight
        )
        remaining = remaining - targets[source]
        remaining_weight = remaining_weight - shares[source]
    return targets


def _with_copy_number(df: DataFrame) -> DataFrame:
    """Add a 0-based ``copy`` number to distinguish identical rows, without shuffling them all to one task."""
    counts = df.groupBy(*df.columns).count()
    runs = counts.selectExpr(
        "*", f"explode(sequence(0, count - 1, {COPIES_PER_RUN})) AS first"
    )
    copy_sql = (
        f"explode(sequence(first, least(first + {COPIES_PER_RUN}, count) - 1)) AS copy"
    )
    return runs.repartition(
        shuffle_partitions(df.sparkSession), "key", "first"
    ).selectExpr(*df.columns, copy_sql)


def _with_exclusive_prefix_sum(
    df: DataFrame, value_sql: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add the sum of ``value_sql`` over preceding rows of the same ``stream``, ordered by ``lane`` and ``order_by``."""
    bucket_cols = ["stream", "lane"]
    value = expr(value_sql)
    totals = df.groupBy(*bucket_cols).agg(F.sum(value).alias("total"))
    bucket_offset = F.sum("total").over(
        Window.partitionBy("stream").orderBy("lane")
    ) - col("total")
    window = (
        Window.partitionBy(*bucket_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_sums = df.withColumn(output_col, F.sum(value).over(window) - value)
    joined = local_sums.join(
        totals.select(*bucket_cols, bucket_offset.alias("earlier")), bucket_cols
    )
    return joined.withColumn(output_col, col(output_col) + col("earlier")).drop(
        "lane", "earlier"
    )


def _schedule_blocks(
    sources: DataFrame, quotas: Sequence[int], block_words: int, num_buckets: int
) -> DataFrame:
    """Assign a ``slot`` to each ``block`` of each ``stream``. The few blocks the sequence misses go at the end."""
    spark = sources.sparkSession
    num_slots = ceil(sum(quotas) / block_words)
    cumulative_weights = np.cumsum(quotas) / max(sum(quotas), 1)

    def assign_stream(slot: pa.Array) -> pa.Array:
        points = ((slot.to_numpy().view(np.uint64) + 1) * GOLDEN_GAMMA >> 11) / 2.0**53
        return pa.array(
            np.searchsorted(cumulative_weights, points, side="right"), pa.int32()
        )

    slots = spark.range(num_slots).select(
        col("id").alias("slot"),
        make_arrow_udf(spark, assign_stream, "int")("id").alias("stream"),
        expr(f"id div {num_slots // num_buckets + 1} AS lane"),
    )
    # Materialize the slots, or Spark reruns the UDF for the join's null check, in a second Python worker per task.
    ranked = materialize(
        _with_exclusive_prefix_sum(materialize(slots), "1", ["slot"], "block")
    )

    slot_counts = sources.join(ranked.groupBy("stream").count(), "stream", "left")
    coverage = slot_counts.selectExpr(
        "stream", "coalesce(count, 0) AS got", f"ceil(quota / {block_words}) AS due"
    )
    missing = coverage.filter("got < due").selectExpr(
        "stream", "posexplode(sequence(got, due - 1)) AS (turn, block)"
    )
    appended = missing.selectExpr(
        "stream", "block", f"{num_slots} + turn * {len(quotas)}L + stream AS slot"
    )
    return ranked.unionByName(appended)


def _build_blocks(
    entries: DataFrame, block_words: int, num_buckets: int, seed: int
) -> DataFrame:
    """Shuffle each source once per epoch, and split its first ``quota`` words into blocks of document segments."""
    eligible = entries.filter("size > 0 AND quota > 0")
    with_epoch = eligible.selectExpr(
        "*", "explode(sequence(0, int((quota - 1) div source_size))) AS epoch"
    )
    with_sort_key = with_epoch.withColumn(
        "draw", xxhash64(lit(seed), "epoch", "key", "copy")
    )
    bucketed = with_sort_key.withColumn(
        "lane", expr(f"epoch * {num_buckets}L + pmod(draw, {num_buckets})")
    )
    with_offset = _with_exclusive_prefix_sum(
        bucketed, "size", ["draw", "key", "copy"], "start"
    ).filter("start < quota")
    return (
        with_offset.withColumn("stop", expr("least(start + size, quota)"))
        .withColumn(
            "block",
            expr(
                f"explode(sequence(start div {block_words}, (stop - 1) div {block_words}))"
            ),
        )
        .withColumn("begin", expr(f"greatest(start, block * {block_words})"))
        .selectExpr(
            *("stream", "block", "key", "copy", "doc_id", "source", "size", "epoch"),
            f"begin % {block_words} AS place",
            "begin - start AS first_word",
            f"least(stop, (block + 1) * {block_words}) - begin AS words",
        )
    )


@dataclass(frozen=True)
class MixPlan:
    """A planned mix of ``docs``.

    ``pieces`` holds the mix, one row per document segment: ``words`` words of document ``doc_id``, starting at
    ``first_word``, placed at word offset ``place`` of the block in ``slot``, during ``epoch`` of its ``source``.
    Slots define the block order; a few slot numbers near the end are unused.
    """

    docs: DataFrame
    key: RowKey
    entries: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, ``source_size``, source ``target``, words ``taken`` and ``first_slot``."""
        used = self.pieces.groupBy("key", "copy").agg(
            F.sum("words").alias("taken"), F.min("slot").alias("first_slot")
        )
        return self.entries.join(used, ["key", "copy"], "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
            "first_slot",
        )

    def documents(self) -> DataFrame:
        """Return the mix as whole documents in training order, with one row for each time a document is sampled.

        The document truncated at a source's target is included if at least half of its words are sampled.
        """
        key_col = temp_column_name(self.docs, "key")
        position_col = temp_column_name(self.docs, "position")
        occurrences = self.pieces.groupBy("key", "copy", "epoch", "size").agg(
            F.sum("words").alias("words"),
            F.min(struct("slot", "place")).alias(position_col),
        )
        selected = occurrences.filter("2 * words >= size").select(
            col("key").alias(key_col), position_col
        )
        keyed_docs = self.docs.withColumn(key_col, self.key.column)
        distinct_docs = (
            keyed_docs if self.key.is_unique else keyed_docs.dropDuplicates([key_col])
        )
        return (
            distinct_docs.join(selected, key_col)
            .orderBy(position_col)
            .drop(key_col, position_col)
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the total word count, in which each ``source`` gets exactly its target word count.

    ``weights`` maps sources to weights; unlisted sources get weight 0. A sequence is instead cycled over the sources in
    code point order. Null is a separate source and sorts last. No document is sampled more than ``max_epochs`` times,
    and the sample counts of two documents from the same source differ by at most one.

    Null and empty texts have size 0 and are never sampled; a long text spans multiple blocks. Duplicate rows are
    separate documents, and ids may be null. The result depends only on the rows and ``seed``, not on row order or
    partitioning. Empty input produces an empty mix.
    """
    spark = docs.sparkSession
    row_key = choose_row_key(docs)
    doc_sizes = docs.select(
        row_key.column.alias("key"), "doc_id", "source", word_count().alias("size")
    )
    doc_sizes = materialize(
        doc_sizes.withColumn("copy", lit(0).cast("long"))
        if row_key.is_unique
        else _with_copy_number(doc_sizes)
    )

    totals = dict(doc_sizes.groupBy("source").sum("size").take(MAX_SOURCES + 1))
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"a mix can have at most {MAX_SOURCES} sources; group them first"
        )
    names = sorted(totals, key=lambda name: (name is None, name))
    if not isinstance(weights, Mapping):
        weights = dict(zip(names, cycle(weights)))
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    sizes = [totals[name] for name in names]
    targets = allocate_source_targets(
        sizes, [weights.get(name, 0) for name in names], share * sum(sizes), max_epochs
    )
    quotas = [round(target) for target in targets]
    sources = create_local_dataframe(
        spark,
        zip(names, range(len(names)), sizes, map(float, targets), quotas),
        "source string, stream int, source_size long, target double, quota long",
    )

    num_buckets = BUCKETS_PER_TASK * shuffle_partitions(spark)
    entries = join_lookup(doc_sizes, sources, ["source"])
    slots = _schedule_blocks(sources, quotas, block_words, num_buckets)
    pieces = (
        _build_blocks(entries, block_words, num_buckets, seed)
        .join(slots, ["stream", "block"])
        .drop("stream", "block")
    )
    return MixPlan(docs, row_key, entries, materialize(pieces))
