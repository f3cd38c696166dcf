"""Exact Jaccard self-join of shingle sets, using the size-aware method (Deng, Tao and Li, 2018).

With all sets sorted in the same order, rarest shingle first, two similar sets must share one shingle in their short
prefixes, and two shingles in prefixes that are one longer. Sets are classed as light or heavy by prefix length:

- A light set enumerates the two-element subsets of its prefix, and is grouped with the light sets that share one.
- A heavy set would have too many subsets. It scans the inverted list of each prefix shingle, which covers all sets.

The boundary is the prefix length that minimizes the combined estimated cost. Candidate groups are never expanded into
pairs. Each set is verified against the group's most representative set, the hub, which resolves a group of
near-duplicates in linear time. Only sets that do not match the hub are compared with the rest, in tiles of bounded
size. Pairs in which both sets match the hub are skipped, since they are already connected.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    flatten,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from spendsieve.llm.arrays import flatten_lists, lengths_to_parent_indices
from spendsieve.llm.components import connected_components
from spendsieve.llm.corpus import RowKey, choose_row_key, temp_column_name
from spendsieve.llm.shingles import (
    SHINGLES_PER_BUCKET,
    FREQUENCY_SHIFT,
    build_shingle_sets,
)
from spendsieve.llm.tasks import map_groups
from spendsieve.runtime import materialize

WORDS_PER_SHINGLE = 5
JACCARD_THRESHOLD_PERCENT = 80
# Cost of scanning one inverted list entry, relative to shuffling one signature.
SCAN_COST = 1 / 32
# Longer prefixes are heavy regardless of scan cost, since their subsets would not fit in a row.
MAX_LIGHT_PREFIX = 256
# Approximate number of sets per side of a tile, counting a set once per TOKENS_PER_UNIT tokens.
TILE_SETS = 1024
TOKENS_PER_UNIT = 256
TOKENS_PER_PRODUCT = 2048


def choose_prefix_boundary(prefix_stats: Sequence[tuple[int, int, float]]) -> int:
    """Choose the maximum light prefix length from (prefix length, set count, total inverted list length) tuples."""
    boundary = saving = best_saving = 0
    for length, num_sets, scanned_entries in sorted(prefix_stats):
        saving += (
            num_sets * length
            + SCAN_COST * scanned_entries
            - num_sets * length * (length + 1) / 2
        )
        if saving > best_saving:
            boundary, best_saving = length, saving
    return boundary


def _with_prefix(sets: DataFrame, percent: int) -> DataFrame:
    """Add a match's minimum overlap (``least``) and the ``prefix`` length that covers its first shared shingle."""
    with_min_overlap = sets.withColumn(
        "least", expr(f"({percent} * size + 99) div 100")
    )
    return with_min_overlap.withColumn("prefix", expr("int(size(tokens) - least + 1)"))


def _compute_prefix_boundary(sets: DataFrame) -> int:
    scan_sql = f"sum(aggregate(slice(tokens, 1, prefix), 0D, (total, token) -> total + (token >> {FREQUENCY_SHIFT})))"
    stats = (
        sets.filter(col("prefix") <= MAX_LIGHT_PREFIX)
        .groupBy("prefix")
        .agg(count("*"), expr(scan_sql))
    )
    return choose_prefix_boundary(stats.collect())


def _generate_signatures(sets: DataFrame, boundary: int) -> DataFrame:
    """Generate one row per prefix subset and per inverted list entry of each set.

    ``reach`` is the maximum overlap if the signature holds the first shared shingles: those shingles plus all that
    follow. ``seeks`` marks the rows that probe for candidates: subsets for a light set, list entries for a heavy one.
    """
    tokens, prefix = col("tokens"), col("prefix")
    is_light = (prefix <= boundary) & (col("least") > 1)

    def make_entry(signature: Column, skipped: Column, is_probe: Column) -> Column:
        return struct(
            signature.alias("signature"),
            (size(tokens) - skipped).alias("reach"),
            is_probe.alias("seeks"),
        )

    def build_subsets(first: Column, pos: Column) -> Column:
        following = F.slice(tokens, pos + 2, prefix - pos)
        return transform(
            following,
            lambda second, gap: make_entry(
                xxhash64(first, second), pos + gap, lit(True)
            ),
        )

    subsets = flatten(
        transform(
            F.slice(tokens, 1, when(is_light, prefix).otherwise(0)), build_subsets
        )
    )
    postings = transform(
        F.slice(tokens, 1, prefix), lambda token, pos: make_entry(token, pos, ~is_light)
    )
    return sets.select("key", "size", inline(concat(subsets, postings)))


def _generate_candidates(signatures: DataFrame, percent: int) -> DataFrame:
    """Return (``hub``, ``key``) candidates such that any two matching sets are a hub and its member, or share a hub.

    Each signature has one hub, so each of its rows is joined at most once. Matching sets satisfy each other's size
    bound at their first shared shingles, so a row is kept only if some set in the group is within its bound, and it is
    within the bound of some set in the group.
    """
    # Size of the largest set for which an overlap of ``reach`` still meets the threshold.
    max_size_sql = f"({100 + percent}L * reach - {percent} * size) div {percent}"
    # The hub is the most representative set: the one with the fewest shingles rarer than the signature.
    groups = signatures.groupBy("signature").agg(
        expr("min_by(key, shiftleft(size - reach, 32) + hash(key)) AS hub"),
        expr("min(size) AS smallest"),
        expr(f"max({max_size_sql}) AS most_room"),
        expr("count(*) > 1 AND any(seeks) AS is_meeting"),
    )
    joined = signatures.join(
        materialize(groups.filter("is_meeting AND smallest <= most_room")), "signature"
    )
    candidates = joined.filter(
        f"key != hub AND smallest <= {max_size_sql} AND size <= most_room"
    )
    return candidates.select("hub", "key").distinct()


def _compute_overlaps(
    tokens: np.ndarray, set_idx: np.ndarray, is_left: np.ndarray, is_right: np.ndarray
) -> np.ndarray:
    """Compute the overlap of each left set with each right set, accumulated over chunks of their shared tokens."""
    _, columns, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = (
        (counts > 1)
        & (np.bincount(columns, is_left[set_idx]) > 0)
        & (np.bincount(columns, is_right[set_idx]) > 0)
    )
    set_idx = set_idx[is_shared[columns]]
    columns = (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]]
    overlaps = np.zeros((is_left.sum(), is_right.sum()), np.int64)
    num_shared = int(is_shared.sum())
    for start in range(0, num_shared, TOKENS_PER_PRODUCT):
        in_chunk = (columns >= start) & (columns < start + TOKENS_PER_PRODUCT)
        incidence = np.zeros(
            (len(is_left), min(TOKENS_PER_PRODUCT, num_shared - start)), np.float32
        )
        incidence[set_idx[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence[is_left] @ incidence[is_right].T).astype(np.int64)
    return overlaps


def _find_tile_edges(tile: pa.Table, percent: int) -> pa.Table:
    """Return a spanning forest of the matches between the tile's two blocks, with at most one edge per set."""
    keys, sizes, blocks = (tile[name].to_numpy() for name in ("key", "size", "block"))
    is_left = blocks == tile["left"][0].as_py()
    is_right = blocks == tile["right"][0].as_py()
    tokens, offsets = flatten_lists(tile["tokens"])
    overlaps = _compute_overlaps(
        tokens.to_numpy(),
        lengths_to_parent_indices(np.diff(offsets)),
        is_left,
        is_right,
    )
    left, right = np.nonzero(
        (100 + percent) * overlaps >= percent * (sizes[is_left, None] + sizes[is_right])
    )
    left = np.flatnonzero(is_left)[left]
    right = np.flatnonzero(is_right)[right]

    roots = np.arange(len(keys))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    is_child = keys != keys[roots]
    return pa.table({"hub": keys[roots][is_child], "key": keys[is_child]})


def _find_member_edges(
    members: DataFrame, sets: DataFrame, percent: int, tile_sets: int
) -> DataFrame:
    """Compare each member that does not match its hub with all other members of that hub.

    A hub's members are hash-partitioned into blocks, with the blocks of unmatched members numbered first. A tile pairs
    an unmatched block with itself or any later block.
    """
    counts = members.groupBy("hub").agg(
        expr(f"ceil(sum(if(is_linked, 0, units)) / {tile_sets}) AS loose"),
        expr(f"ceil(sum(if(is_linked, units, 0)) / {tile_sets}) AS tied"),
        expr("count(*) AS members"),
    )
    unresolved = members.join(
        materialize(counts.filter("loose > 0 AND members > 1")), "hub"
    )
    block_sql = "if(is_linked, loose + pmod(xxhash64(key), tied), pmod(xxhash64(key), loose)) AS block"
    other_block_sql = (
        "explode(sequence(0, loose + if(is_linked, 0, tied) - 1)) AS other"
    )
    replicated = unresolved.join(sets, "key").selectExpr(
        "hub", "key", "size", "tokens", block_sql, other_block_sql
    )
    tiled = replicated.selectExpr(
        "*", "least(block, other) AS left", "greatest(block, other) AS right"
    )
    return map_groups(
        tiled,
        ["hub", "left", "right"],
        partial(_find_tile_edges, percent=percent),
        "hub long, key long",
    )


def _build_similarity_edges(
    sets: DataFrame, percent: int, boundary: int | None, tile_sets: int
) -> DataFrame:
    """Build edges between set keys that give the same connected components as the full similarity graph."""
    prefixed = _with_prefix(sets, percent)
    max_light_prefix = (
        _compute_prefix_boundary(prefixed) if boundary is None else boundary
    )
    candidates = _generate_candidates(
        _generate_signatures(prefixed, max_light_prefix), percent
    )
    hubs = sets.selectExpr("key AS hub", "size AS hub_size", "tokens AS hub_tokens")

    def meets_threshold(overlap_sql: str) -> str:
        return f"{100 + percent}L * {overlap_sql} >= {percent} * (size + hub_size)"

    match_sql = f"{meets_threshold('least(size, hub_size)')} AND {meets_threshold('size(array_intersect(tokens, hub_tokens))')}"
    pairs = candidates.join(sets, "key").join(hubs, "hub")
    units_sql = f"ceil(size(tokens) / {TOKENS_PER_UNIT}) AS units"
    members = materialize(
        pairs.selectExpr("hub", "key", units_sql, f"{match_sql} AS is_linked")
    )
    return (
        members.filter("is_linked")
        .select("hub", "key")
        .union(_find_member_edges(members, sets, percent, tile_sets))
    )


def _assign_clusters(
    docs: DataFrame,
    row_key: RowKey,
    words_per_shingle: int,
    percent: int,
    boundary: int | None = None,
    bucket_shingles: int = SHINGLES_PER_BUCKET,
    tile_sets: int = TILE_SETS,
) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, ``size`` and, if it has words, its cluster's ``root`` and ``least_id``."""
    if words_per_shingle < 1 or not 0 < percent <= 100:
        raise ValueError(
            "words_per_shingle must be at least 1, and percent from 1 to 100"
        )
    sets = build_shingle_sets(
        docs, row_key, words_per_shingle, percent, bucket_shingles
    )
    roots = connected_components(
        _build_similarity_edges(sets.shared, percent, boundary, tile_sets)
    )
    with_root = sets.distinct.join(
        roots.withColumnRenamed("node", "key"), "key", "left"
    )
    with_root = materialize(
        with_root.selectExpr("digest", "doc_id", "coalesce(root, key) AS root")
    )
    clusters = with_root.join(
        materialize(with_root.groupBy("root").agg(F.min("doc_id").alias("least_id"))),
        "root",
    )
    return sets.documents.join(clusters.drop("doc_id"), "digest", "left")


def cluster_near_duplicates(
    docs: DataFrame,
    words_per_shingle: int = WORDS_PER_SHINGLE,
    percent: int = JACCARD_THRESHOLD_PERCENT,
    boundary: int | None = None,
    bucket_shingles: int = SHINGLES_PER_BUCKET,
    tile_sets: int = TILE_SETS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A document's set holds the distinct shingles of its full text, with A to Z lowercased, as 64-bit hashes. A text
    shorter than a shingle forms a single shingle. Two documents match if their Jaccard similarity is at least
    ``percent`` percent. Null, empty and blank texts have the empty set, which matches nothing. Duplicate rows are
    treated like any other copies. A row with a null id matches as usual but cannot label a cluster, so its
    ``component_id`` is null unless it is connected to a row with an id. Other columns are ignored, and empty input
    returns no rows.

    ``boundary`` overrides the maximum light prefix length. Like the bucket and tile sizes, it never affects the result.
    """
    clusters = _assign_clusters(
        docs,
        choose_row_key(docs),
        words_per_shingle,
        percent,
        boundary,
        bucket_shingles,
        tile_sets,
    )
    return clusters.selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(least_id, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    words_per_shingle: int = WORDS_PER_SHINGLE,
    percent: int = JACCARD_THRESHOLD_PERCENT,
) -> DataFrame:
    """Keep the document with the smallest id (nulls last), unchanged, from each ``cluster_near_duplicates`` cluster.

    Each document without words is its own cluster. Identical rows are deduplicated whether or not they have words.
    """
    key_col = temp_column_name(docs, "key")
    row_key = choose_row_key(docs)
    clusters = _assign_clusters(docs, row_key, words_per_shingle, percent)
    first_key = expr("min_by(key, (doc_id IS NULL, doc_id, key))").alias(key_col)
    keys_to_keep = (
        clusters.groupBy(coalesce("root", "key")).agg(first_key).select(key_col)
    )
    retained_docs = docs.withColumn(key_col, row_key.column).join(
        keys_to_keep, key_col, "left_semi"
    )
    return (
        retained_docs if row_key.is_unique else retained_docs.dropDuplicates([key_col])
    ).drop(key_col)
