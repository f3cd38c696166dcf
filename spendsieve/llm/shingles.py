"""Build word shingle sets for documents, keeping only what a similarity join needs.

Nearly all shingles in a corpus occur once, so they only need to be counted, not stored. Finding the shared ones takes
one shuffle of every shingle, and joining them back to their documents takes a much smaller one. Both shuffles pack a
batch's entries for each bucket into a single row (a cell), since a row per entry would cost several times its 16 bytes.
"""

from functools import partial
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr

from spendsieve.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    run_start_mask,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    wrapping_sums,
)
from spendsieve.llm.corpus import RowKey
from spendsieve.llm.tasks import map_batches, map_cogrouped_buckets, map_buckets
from spendsieve.llm.words import split_words, hash_words
from spendsieve.runtime import materialize, materialize_with_metrics, shuffle_partitions

SHINGLES_PER_BUCKET = 1 << 20
# A token packs a shared shingle's document frequency (high bits) and id (low bits), so tokens sort rarest first.
FREQUENCY_SHIFT = 48
MAX_FREQUENCY = (1 << 15) - 1
# A shingle is hot if it fills about this fraction of a bucket. Its entries are salted across all buckets to avoid skew.
HOT_SHARE = 1 / 32
# Hot shingles are detected by sampling entries, at a rate where a borderline hot shingle is expected this many times.
HOT_MIN_OCCURRENCES = 16
# Cap on the number of hot shingles. Any beyond it each account for too small a fraction of all entries to matter.
MAX_HOT_SHINGLES = 1 << 18

_CELLS_SCHEMA = "bucket int, keys binary, values binary"
_SETS_SCHEMA = "key long, size long, tokens array<long>"


class ShingleSets(NamedTuple):
    """The shingle sets of a corpus.

    ``documents`` has ``key``, ``doc_id``, ``size`` and the set's 128-bit ``digest`` for each input row.
    ``distinct`` has one row per non-empty set's ``digest``, with its ``size`` and the minimum ``key`` and ``doc_id``.
    ``shared`` has ``key``, ``size`` and the sorted ``tokens`` of each distinct set with enough shared shingles.
    """

    documents: DataFrame
    distinct: DataFrame
    shared: DataFrame


def hash_shingles(
    texts: pa.Array, words_per_shingle: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes, and their offsets.

    A text with at least one word but fewer than ``words_per_shingle`` is padded to a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    padding = np.where(lengths > 0, np.maximum(words_per_shingle - lengths, 0), 0)
    padded = np.insert(
        hash_words(words.vocabulary)[words.ids],
        np.repeat(words.offsets[1:], padding),
        0,
    )
    rolling = padded
    for shift in range(1, words_per_shingle):
        rolling = rolling[:-1] * GOLDEN_GAMMA + padded[shift:]
    counts = np.maximum(lengths + padding - words_per_shingle + 1, 0)
    hashes = mix64(
        rolling[concat_ranges(lengths_to_offsets(lengths + padding)[:-1], counts)]
    )
    offsets = lengths_to_offsets(counts)

    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first = run_start_mask(hashes)
    is_first[offsets[:-1][counts > 0]] = True
    return hashes[is_first], lengths_to_offsets(is_first)[offsets]


def _build_shingle_entries(
    texts: pa.RecordBatch, words_per_shingle: int
) -> tuple[np.ndarray, ...]:
    """Return the shingle hashes, their offsets, each entry's document key, and each hash salted with that key."""
    hashes, offsets = hash_shingles(texts["text"], words_per_shingle)
    keys = np.repeat(texts["key"].to_numpy(), np.diff(offsets))
    return hashes, offsets, keys, mix64(hashes + keys.view(np.uint64) * GOLDEN_GAMMA)


def _summarize_shingle_sets(
    texts: pa.RecordBatch, words_per_shingle: int, sampled_share: float
) -> pa.RecordBatch:
    hashes, offsets, _, salted_hashes = _build_shingle_entries(texts, words_per_shingle)
    digests = np.column_stack(
        [wrapping_sums(hashes, offsets), wrapping_sums(mix64(hashes), offsets)]
    )
    is_sampled = salted_hashes <= sampled_share * 2.0**64
    return pa.record_batch(
        {
            "key": texts["key"],
            "doc_id": texts["doc_id"],
            "size": np.diff(offsets),
            "digest": to_binary_array(digests.ravel(), 2 * np.arange(len(offsets))),
            "sampled": to_list_array(
                hashes[is_sampled].view(np.int64),
                lengths_to_offsets(is_sampled)[offsets],
            ),
        }
    )


def _pack_cells(
    bucket_hashes: np.ndarray, buckets: int, keys: np.ndarray, values: np.ndarray
) -> dict[str, pa.Array]:
    """Partition entries by ``bucket_hashes`` and pack the keys and values of each non-empty bucket into one row."""
    bucket_ids = (bucket_hashes % np.uint64(buckets)).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    offsets = np.append(np.flatnonzero(run_start_mask(bucket_ids[order])), len(order))
    return {
        "bucket": pa.array(bucket_ids[order[offsets[:-1]]], pa.int32()),
        "keys": to_binary_array(keys[order], offsets),
        "values": to_binary_array(values[order], offsets),
    }


def _unpack_cells(cells: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    if not len(cells):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return flatten_bytes(cells["keys"])[0].view(np.int64), flatten_bytes(
        cells["values"]
    )[0].view(np.int64)


def _pack_by_key(
    keys: np.ndarray, values: np.ndarray, buckets: int
) -> dict[str, pa.Array]:
    order = np.argsort(keys)
    return _pack_cells(
        mix64(keys[order].view(np.uint64)), buckets, keys[order], values[order]
    )


def _is_in(hashes: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(hashes.view(np.int64)), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def _partition_shingles(
    texts: pa.RecordBatch, words_per_shingle: int, hot: np.ndarray, buckets: int
) -> pa.RecordBatch:
    hashes, _, keys, salted_hashes = _build_shingle_entries(texts, words_per_shingle)
    return pa.record_batch(
        _pack_cells(
            np.where(_is_in(hashes, hot), salted_hashes, hashes), buckets, keys, hashes
        )
    )


def _assign_shared_tokens(cells: pa.Table, hot: np.ndarray, buckets: int) -> pa.Table:
    """Count a bucket's shingles and emit a (document key, token) entry for each occurrence of a shared shingle."""
    keys, hashes = _unpack_cells(cells)
    unique_hashes, inverse, frequencies = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    is_hot = _is_in(unique_hashes, hot)
    is_shared = is_hot | (frequencies > 1)
    shingle_ids = len(hot) + np.cumsum(is_shared) * buckets + cells["bucket"][0].as_py()
    tokens = np.minimum(frequencies, MAX_FREQUENCY) << FREQUENCY_SHIFT | shingle_ids
    tokens[is_hot] = MAX_FREQUENCY << FREQUENCY_SHIFT | np.searchsorted(
        hot, unique_hashes[is_hot]
    )
    is_shared_entry = is_shared[inverse]
    return pa.table(
        _pack_by_key(keys[is_shared_entry], tokens[inverse[is_shared_entry]], buckets)
    )


def _partition_set_sizes(sets: pa.RecordBatch, buckets: int) -> pa.RecordBatch:
    return pa.record_batch(
        _pack_by_key(sets["key"].to_numpy(), sets["size"].to_numpy(), buckets)
    )


def _assemble_token_sets(
    token_cells: pa.Table, size_cells: pa.Table, percent: int
) -> pa.Table:
    """Collect the sorted tokens of each set in ``size_cells`` that shares at least ``percent`` of its shingles."""
    (token_keys, tokens), (keys, sizes) = _unpack_cells(token_cells), _unpack_cells(
        size_cells
    )
    order = np.argsort(token_keys)
    starts, stops = (
        np.searchsorted(token_keys[order], keys, side) for side in ("left", "right")
    )
    is_candidate = 100 * (stops - starts) >= percent * sizes
    counts = (stops - starts)[is_candidate]
    tokens = tokens[order[concat_ranges(starts[is_candidate], counts)]]
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        tokens[start:stop].sort()
    return pa.table(
        {
            "key": keys[is_candidate],
            "size": sizes[is_candidate],
            "tokens": to_list_array(tokens, offsets),
        }
    )


def build_shingle_sets(
    docs: DataFrame,
    key: RowKey,
    words_per_shingle: int,
    percent: int,
    bucket_shingles: int = SHINGLES_PER_BUCKET,
) -> ShingleSets:
    """Build the shingle sets of all documents.

    Sets with less than ``percent`` of their shingles in other documents are excluded from ``shared``.
    """
    texts = docs.select(key.column.alias("key"), col("doc_id").cast("long"), "text")
    sampled_share = HOT_MIN_OCCURRENCES / (HOT_SHARE * bucket_shingles)
    summarize_batch = partial(
        _summarize_shingle_sets,
        words_per_shingle=words_per_shingle,
        sampled_share=sampled_share,
    )
    summaries, metrics = materialize_with_metrics(
        map_batches(
            texts,
            summarize_batch,
            "key long, doc_id long, size long, digest binary, sampled array<long>",
        ),
        expr("coalesce(sum(size), 0) AS shingles"),
    )
    min_aggs = [F.min(name).alias(name) for name in ("key", "doc_id", "size")]
    distinct = materialize(
        summaries.filter("size > 0").groupBy("digest").agg(*min_aggs)
    )

    sample_counts = (
        summaries.select(explode("sampled").alias("hash")).groupBy("hash").count()
    )
    hot_rows = (
        sample_counts.filter(col("count") >= HOT_MIN_OCCURRENCES)
        .orderBy(desc("count"), "hash")
        .take(MAX_HOT_SHINGLES)
    )
    hot = np.sort(np.array([row.hash for row in hot_rows], np.int64))

    buckets = max(
        ceil(metrics["shingles"] / bucket_shingles),
        shuffle_partitions(docs.sparkSession),
    )
    partition_batch = partial(
        _partition_shingles,
        words_per_shingle=words_per_shingle,
        hot=hot,
        buckets=buckets,
    )
    shingle_cells = map_batches(
        texts if key.is_unique else texts.dropDuplicates(["key"]),
        partition_batch,
        _CELLS_SCHEMA,
    )
    tokens = map_buckets(
        shingle_cells,
        buckets,
        partial(_assign_shared_tokens, hot=hot, buckets=buckets),
        _CELLS_SCHEMA,
    )
    sizes = map_batches(
        distinct.select("key", "size"),
        partial(_partition_set_sizes, buckets=buckets),
        _CELLS_SCHEMA,
    )
    shared = map_cogrouped_buckets(
        tokens, sizes, partial(_assemble_token_sets, percent=percent), _SETS_SCHEMA
    )
    return ShingleSets(summaries.drop("sampled"), distinct, materialize(shared))
