"""Exact substring deduplication: remove long passages that occur more than once in a corpus, using suffix arrays.

A suffix array of the whole corpus does not fit on one machine, so the corpus is first partitioned into buckets such
that identical windows (substrings of the minimum length) are always co-located. A window's anchor is its minimizer:
the minimum hash of its shorter substrings, which depends only on the window's content. A segment is a span of text
whose windows all share an anchor.

1. Split the texts into segments, shuffling only their hashes and positions. Most anchors occur once and therefore
   cannot contain a repeat.
2. Deduplicate and count identical segments, so a passage with a million copies costs the same as one with two.
3. Partition the remaining candidate segments into buckets by anchor. In each bucket's suffix array, a window is
   repeated if it equals an adjacent entry. Skewed anchors, with too many distinct segments for one bucket, are
   repartitioned using longer anchors.
4. Join the repeated ranges back to every occurrence of their segment and remove them.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    first,
    length,
    lit,
    make_valid_utf8,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from spendsieve.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    run_start_mask,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    mix64,
)
from spendsieve.llm.corpus import choose_row_key, temp_column_name, text_bytes
from spendsieve.llm.suffix_array import suffix_array
from spendsieve.llm.tasks import make_arrow_udf, map_batches, map_buckets
from spendsieve.runtime import materialize, materialize_with_metrics

MIN_BYTES = 400
# Sorting a bucket takes about 80 bytes of memory per input byte.
BUCKET_BYTES = 1 << 20
# Number of windows hashed or compared at a time, sized to fit in the CPU cache.
CHUNK_WINDOWS = 1 << 15

SEGMENT_KEY = ["anchor", "digest"]


def _compute_anchors(
    data: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and the hash of its last substring, both computed by repeatedly doubling the span."""
    hashes = mix64(np.arange(1, 257, dtype=np.uint64)).take(data)
    span = 1
    multiplier = int(GOLDEN_GAMMA)
    while span < anchor_bytes:
        shift = min(span, anchor_bytes - span)
        hashes = hashes[:-shift] * np.uint64(multiplier) + hashes[shift:]
        span = span + shift
        multiplier = multiplier * multiplier % 2**64
    min_hashes = hashes
    while span < window:
        shift = min(span - anchor_bytes + 1, window - span)
        min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
        span = span + shift
    return min_hashes, hashes[window - anchor_bytes :]


def _find_anchor_runs(
    data: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the windows where the anchor changes, the new anchors, and the windows where the current anchor recurs."""
    chunks = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    prev_anchor = None
    for start in range(0, len(data) - window + 1, CHUNK_WINDOWS):
        anchors, tail_hashes = _compute_anchors(
            data[start : start + CHUNK_WINDOWS + window - 1], window, anchor_bytes
        )
        is_run_start = run_start_mask(anchors)
        is_run_start[0], prev_anchor = (
            prev_anchor is None or anchors[0] != prev_anchor,
            anchors[-1],
        )
        run_starts = np.flatnonzero(is_run_start)
        chunks.append(
            (
                start + run_starts,
                anchors[run_starts],
                start + np.flatnonzero((tail_hashes == anchors) & ~is_run_start),
            )
        )
    return tuple(map(np.concatenate, zip(*chunks)))


def _split_into_segments(
    texts: pa.RecordBatch, window: int, anchor_bytes: int
) -> pa.RecordBatch:
    """Return one row of metadata per segment.

    ``recurs`` is true if the anchor repeats within the segment, which is always the case if one of its windows does.
    """
    data, offsets = flatten_bytes(texts["data"])
    run_starts, anchors, recurrences = _find_anchor_runs(data, window, anchor_bytes)
    window_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    bounds = np.sort(np.concatenate([run_starts, offsets, window_ends]))
    bounds = bounds[run_start_mask(bounds)]
    is_within_text = (
        bounds[:-1] < window_ends[np.searchsorted(offsets, bounds[:-1], "right") - 1]
    )
    span_starts = bounds[:-1][is_within_text]
    ends = bounds[1:][is_within_text]

    # Periodic text keeps the same anchor indefinitely, so split long runs.
    segment_counts = -(-(ends - span_starts) // window)
    starts = np.repeat(span_starts, segment_counts) + window * concat_ranges(
        0, segment_counts
    )
    ends = np.minimum(starts + window, np.repeat(ends, segment_counts))
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    stops = ends + window - 1
    view = memoryview(data)
    digests = [
        xxh3_64_intdigest(view[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    return pa.record_batch(
        {
            "key": texts["key"].take(text_idx),
            "copies": texts["copies"].take(text_idx),
            "start": (starts - offsets[text_idx]).astype(np.int32),
            "size": (stops - starts).astype(np.int32),
            "anchor": anchors[np.searchsorted(run_starts, starts, "right") - 1].view(
                np.int64
            ),
            "digest": np.array(digests, np.uint64).view(np.int64),
            "recurs": np.searchsorted(recurrences, ends)
            > np.searchsorted(recurrences, starts, "right"),
        }
    )


def _read_segments(texts: pa.RecordBatch) -> pa.RecordBatch:
    """Extract the bytes of the segments listed in each text's ``wanted`` column."""
    (data, offsets), (segments, list_offsets) = flatten_bytes(
        texts["data"]
    ), flatten_lists(texts["wanted"])
    starts = (
        offsets[lengths_to_parent_indices(np.diff(list_offsets))]
        + segments.field("start").to_numpy()
    )
    sizes = segments.field("size").to_numpy()
    view = memoryview(data)
    buffer = b"".join(
        [
            view[start:stop]
            for start, stop in zip(starts.tolist(), (starts + sizes).tolist())
        ]
    )
    metadata = {name: segments.field(name) for name in (*SEGMENT_KEY, "is_crowded")}
    return pa.record_batch(
        metadata
        | {
            "data": to_binary_array(
                np.frombuffer(buffer, np.uint8), lengths_to_offsets(sizes)
            )
        }
    )


def _merge_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent ranges."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > stops[:-1]
    return starts[is_gap[:-1]], stops[is_gap[1:]]


def _find_bucket_repeats(segments: pa.Table, window: int) -> pa.Table:
    """Return the ranges of each segment covered by a window that occurs more than once in the bucket."""
    data, offsets = flatten_bytes(segments["data"])
    symbols = np.insert(data.astype(np.uint16) + 1, offsets, 0)
    segment_starts = offsets[:-1] + np.arange(1, len(offsets))
    is_window_start = np.zeros(len(symbols), bool)
    is_window_start[concat_ranges(segment_starts, np.diff(offsets) - window + 1)] = True
    order = suffix_array(symbols)
    order = order[is_window_start[order]]

    windows = sliding_window_view(np.insert(data, offsets, 0), window)
    equals_next = np.zeros(len(order), bool)
    for start in range(0, len(order) - 1, CHUNK_WINDOWS):
        chunk = windows[order[start : start + CHUNK_WINDOWS + 1]]
        equals_next[start : start + len(chunk) - 1] = (chunk[:-1] == chunk[1:]).all(
            axis=1
        )
    repeat_starts = order[equals_next | np.roll(equals_next, 1)]

    starts, stops = _merge_ranges(repeat_starts, repeat_starts + window)
    segment_idx = np.searchsorted(segment_starts, starts, "right") - 1
    ranges = {
        "first": (starts - segment_starts[segment_idx]).astype(np.int32),
        "last": (stops - segment_starts[segment_idx]).astype(np.int32),
    }
    return pa.table(
        {name: segments[name].take(segment_idx) for name in SEGMENT_KEY} | ranges
    )


def _merge_ranges_by_key(ranges: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent ranges for each ``key``."""
    window_spec = "PARTITION BY key ORDER BY start, stop"
    prev_max_stop = f"max(stop) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged = ranges.selectExpr("*", f"start > {prev_max_stop} AS follows_gap")
    runs = flagged.selectExpr("*", f"count_if(follows_gap) OVER ({window_spec}) AS run")
    return runs.groupBy("key", "run").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )


def _find_variant_repeats(
    texts: DataFrame,
    variants: DataFrame,
    window: int,
    longer_anchor_sizes: Sequence[int],
    bucket_bytes: int,
) -> Iterator[DataFrame]:
    """Yield DataFrames of the repeated ranges (``first`` to ``last``) within distinct segments.

    ``variants`` has one row per distinct segment, with ``place`` pointing to an occurrence to read its bytes from.
    """
    yield variants.filter("copies > 1").selectExpr(
        *SEGMENT_KEY, "0 AS first", "size AS last"
    )

    anchor_stats = variants.groupBy("anchor").agg(
        expr("sum(size) AS bytes"), expr("min(copies) AS copies")
    )
    is_skewed = (col("bytes") > bucket_bytes // 2) & lit(bool(longer_anchor_sizes))
    candidate_anchors, metrics = materialize_with_metrics(
        anchor_stats.filter("copies = 1").select(
            "anchor", "bytes", is_skewed.alias("is_crowded")
        ),
        expr("sum(if(is_crowded, 0, bytes)) AS bytes"),
        expr("count_if(is_crowded) AS crowded"),
    )
    if not metrics["bytes"] and not metrics["crowded"]:
        return
    to_read = variants.join(candidate_anchors, "anchor").groupBy("place.key")
    to_read = to_read.agg(
        collect_list(struct("place.start", "size", *SEGMENT_KEY, "is_crowded")).alias(
            "wanted"
        )
    )
    segment_schema = "anchor long, digest long, is_crowded boolean, data binary"
    segments = materialize(
        map_batches(texts.join(to_read, "key"), _read_segments, segment_schema)
    )

    if num_buckets := ceil(metrics["bytes"] / bucket_bytes):
        bucketed = segments.filter("NOT is_crowded").withColumn(
            "bucket", expr(f"pmod(xxhash64(anchor), {num_buckets})")
        )
        find_repeats = partial(_find_bucket_repeats, window=window)
        yield map_buckets(
            bucketed,
            num_buckets,
            find_repeats,
            "anchor long, digest long, first int, last int",
        )
    if metrics["crowded"]:
        skewed = segments.filter("is_crowded").selectExpr(
            "(anchor, digest) AS key", "1L AS copies", "data"
        )
        # Longer anchors produce many short ranges. Merge them, or each would be joined to every copy of its segment.
        ranges = _merge_ranges_by_key(
            _find_repeated_ranges(skewed, window, longer_anchor_sizes, bucket_bytes)
        )
        yield ranges.select("key.*", "start", "stop")


def _find_repeated_ranges(
    texts: DataFrame, window: int, anchor_sizes: Sequence[int], bucket_bytes: int
) -> DataFrame:
    """Return possibly overlapping byte ranges (``key``, ``start``, ``stop``) that cover exactly the repeated windows.

    ``texts`` must have a unique ``key``, the text bytes in ``data``, and the occurrence count in ``copies``.
    """
    anchor_bytes, *longer_anchor_sizes = anchor_sizes
    key_type = texts.schema["key"].dataType.simpleString()
    segment_schema = f"key {key_type}, copies long, start int, size int, anchor long, digest long, recurs boolean"
    split_texts = partial(
        _split_into_segments, window=window, anchor_bytes=anchor_bytes
    )
    segments = materialize(map_batches(texts, split_texts, segment_schema))
    anchor_counts = segments.groupBy("anchor").agg(
        expr("sum(copies + int(recurs)) AS uses")
    )
    candidates = materialize(
        segments.join(
            materialize(anchor_counts.filter("uses > 1").drop("uses")),
            "anchor",
            "left_semi",
        )
    )

    variants = materialize(
        candidates.groupBy(*SEGMENT_KEY, "size").agg(
            expr("sum(copies) AS copies"), expr("min((key, start)) AS place")
        )
    )
    repeats = reduce(
        DataFrame.union,
        _find_variant_repeats(
            texts, variants, window, longer_anchor_sizes, bucket_bytes
        ),
    )
    occurrences = candidates.join(materialize(repeats), SEGMENT_KEY)
    return occurrences.selectExpr(
        "key", "start + first AS start", "start + last AS stop"
    )


def _remove_ranges(texts: pa.Array, covered: pa.Array) -> pa.StructArray:
    """Return each text's merged ``covered`` ranges and the bytes left after removing them."""
    (data, offsets), (ranges, list_offsets) = flatten_bytes(texts), flatten_lists(
        covered
    )
    # Leave a gap after each text so that ranges from adjacent texts are not merged.
    padded_offsets = offsets + np.arange(len(offsets))
    shift = padded_offsets[lengths_to_parent_indices(np.diff(list_offsets))]
    starts, stops = _merge_ranges(
        *(ranges.field(name).to_numpy() + shift for name in ("start", "stop"))
    )
    text_idx = np.searchsorted(padded_offsets, starts, "right") - 1
    span_offsets = np.searchsorted(starts, padded_offsets)
    spans = pa.StructArray.from_arrays(
        [starts - padded_offsets[text_idx], stops - padded_offsets[text_idx]],
        ["start", "stop"],
    )

    edges = np.concatenate(
        [
            [0],
            np.column_stack([starts - text_idx, stops - text_idx]).ravel(),
            [len(data)],
        ]
    )
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    kept_bytes = to_binary_array(
        data[keep_mask], offsets - lengths_to_offsets(stops - starts)[span_offsets]
    )
    return pa.StructArray.from_arrays(
        [to_list_array(spans, span_offsets), kept_bytes], ["spans", "kept"]
    )


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs elsewhere, including in the same document.

    Returns one row per input row, adding ``removed_spans`` (the merged removed ranges, as ``start`` and exclusive
    ``stop`` offsets in UTF-8 bytes) and ``kept_bytes`` (the remaining bytes). A range may split a character, so
    ``kept_text`` decodes those bytes with U+FFFD replacing invalid sequences. All occurrences are removed, including
    overlapping ones, and repeats are detected on the original input only.

    Matches never cross document boundaries. Null texts are treated as empty, and texts shorter than ``min_bytes`` are
    always kept. Duplicate rows count as separate occurrences, and ids may be null. Empty input returns no rows. Whole
    segments are considered equal if two 64-bit hashes match; everything else is compared byte by byte.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    key_col, covered_col, result_col = (
        temp_column_name(docs, name) for name in ("key", "covered", "result")
    )
    row_key = choose_row_key(docs)
    texts = docs.select(
        row_key.column.alias("key"),
        lit(1).cast("long").alias("copies"),
        text_bytes().alias("data"),
    )
    texts = texts.filter(length("data") >= min_bytes)
    if not row_key.is_unique:
        texts = texts.groupBy("key").agg(
            F.sum("copies").alias("copies"), first("data").alias("data")
        )

    anchor_sizes = sorted({ceil(min_bytes * 0.32), ceil(min_bytes * 0.92), min_bytes})
    ranges = _find_repeated_ranges(texts, min_bytes, anchor_sizes, bucket_bytes)
    ranges_by_key = ranges.groupBy(col("key").alias(key_col)).agg(
        collect_list(struct("start", "stop")).alias(covered_col)
    )

    remove_ranges_udf = make_arrow_udf(
        docs.sparkSession,
        _remove_ranges,
        "spans array<struct<start: long, stop: long>>, kept binary",
    )
    has_repeats = col(covered_col).isNotNull()
    docs_with_ranges = docs.withColumn(key_col, row_key.column).join(
        materialize(ranges_by_key), key_col, "left"
    )
    return (
        docs_with_ranges.withColumn(
            result_col, remove_ranges_udf(when(has_repeats, text_bytes()), covered_col)
        )
        .withColumn("removed_spans", col(result_col)["spans"])
        .withColumn(
            "kept_bytes",
            when(has_repeats, col(result_col)["kept"]).otherwise(text_bytes()),
        )
        .withColumn("kept_text", make_valid_utf8(col("kept_bytes").cast("string")))
        .drop(key_col, covered_col, result_col)
    )
