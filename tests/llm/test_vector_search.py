"""Test multi-index hashing and M-tree vector search against brute-force search."""

import math

import numpy as np
import pytest

from spendsieve.llm.mtree import HIGHEST, LOWEST, NO_ROW, MTree, top_inner_products
from spendsieve.llm.multi_index_hashing import (
    BinaryCoder,
    MultiIndex,
    nearest_neighbours,
)
from tests.llm.support import vectors, with_clashing_columns

EDGE_CASE_VECTORS = [
    (0, [1, 0]),
    (0, [1, 0]),
    (4, [2, 2]),
    (3, [2, 2]),
    (5, [-1, 0]),
    (6, [0, 0]),
    (7, None),
    (8, [1, None]),
    (9, [math.nan, 1]),
    (10, [math.inf, 1]),
    (11, []),
    (12, [1, 0, 0]),
    (None, [1, 0]),
]


def brute_force_top_k(scores: np.ndarray, excluded_row: int, k: int) -> list[int]:
    return [
        row
        for row in np.argsort(-scores, kind="stable").tolist()
        if row != excluded_row
    ][:k]


def test_multi_index_returns_exactly_the_codes_within_hamming_radius():
    rng = np.random.default_rng(0)
    bit_flips = rng.random((3000, 64)) < rng.random((3000, 1))
    codes = np.packbits(bit_flips, axis=1).view(np.uint64).ravel() ^ np.uint64(
        0x0123456789ABCDEF
    )
    index = MultiIndex(codes)
    for code in (np.uint64(0x0123456789ABCDEF), codes[5]):
        for radius in range(65):
            expected = np.flatnonzero(np.bitwise_count(codes ^ code) <= radius)
            np.testing.assert_array_equal(index.within(code, radius), expected)


def test_learned_rotation_quantizes_better_than_random_rotation():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(20, 64))[rng.integers(20, size=1000)] + 0.3 * rng.normal(
        size=(1000, 64)
    )
    coder = BinaryCoder.fit(points, 0)
    random_rotation = np.linalg.qr(rng.normal(size=(64, 64)))[0]
    np.testing.assert_allclose(
        coder.projection.T @ coder.projection, np.eye(64), atol=1e-9
    )
    centred = points - coder.centre
    assert (
        np.abs(centred @ coder.projection).mean()
        > 1.1 * np.abs(centred @ random_rotation).mean()
    )


@pytest.mark.parametrize(("dimensions", "clusters"), [(64, 0), (12, 0), (150, 30)])
def test_hash_search_meets_recall_target_and_returns_exact_cosines(
    spark, dimensions, clusters
):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(2000, dimensions)).astype(np.float32)
    if clusters:
        points += (
            2
            * rng.normal(size=(clusters, dimensions))[rng.integers(clusters, size=2000)]
        )
    df = vectors(spark, enumerate(points))
    actual = nearest_neighbours(
        df, df.filter("vec_id % 20 = 0"), sample_rows=1000, block_rows=700
    ).collect()
    unit_vectors = points / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    expected = {
        (query, row)
        for query in range(0, 2000, 20)
        for row in brute_force_top_k(cosines[query], query, 5)
    }
    assert len(actual) == len(expected) and len(
        expected & {(row.query_id, row.vec_id) for row in actual}
    ) >= 0.92 * len(expected)
    assert all(
        row.score == pytest.approx(cosines[row.query_id, row.vec_id], abs=1e-12)
        for row in actual
    )


def test_hash_search_handles_edge_cases_and_expands_insufficient_radius(spark):
    df = with_clashing_columns(vectors(spark, EDGE_CASE_VECTORS))
    actual = sorted(nearest_neighbours(df, df, radius=0).collect())
    assert {row.query_id for row in actual} == {0, 3, 4, 5}
    assert [row[:3] for row in actual[:4]] == [
        (0, 1, 3),
        (0, 2, 4),
        (0, 3, 5),
        (3, 1, 4),
    ]
    assert [row.score for row in actual[:4]] == pytest.approx(
        [0.5**0.5, 0.5**0.5, -1, 1]
    )


@pytest.mark.parametrize(
    ("count", "dimensions", "spread"),
    [(1, 3, 9), (33, 2, 2), (1500, 3, 3), (2500, 40, 1000)],
)
def test_mtree_matches_brute_force_and_breaks_ties_by_lowest_row_index(
    count, dimensions, spread
):
    points = np.random.default_rng(3).integers(-spread, spread, (count, dimensions))
    points[::3] = points[0]
    query_indices = np.arange(0, count, 37)
    rows, scores, _ = MTree(points).search(points[query_indices], 10, query_indices)
    for query, top_rows, top_scores in zip(query_indices, rows, scores):
        inner_products = points @ points[query]
        assert top_rows[top_rows != NO_ROW].tolist() == brute_force_top_k(
            inner_products, query, 10
        )
        assert (
            top_scores[top_rows != NO_ROW].tolist()
            == inner_products[top_rows[top_rows != NO_ROW]].tolist()
        )


def test_mtree_pruning_skips_most_inner_products_on_clustered_vectors():
    rng = np.random.default_rng(4)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=6000)] + 0.05 * rng.normal(
        size=(6000, 16)
    )
    points = (1000 * points / np.linalg.norm(points, axis=1, keepdims=True)).astype(
        np.int64
    )
    result = MTree(points).search(points[:50], 10, np.arange(50))
    assert result.rows.tolist() == [
        brute_force_top_k(points @ points[query], query, 10) for query in range(50)
    ]
    assert result.products < 0.25 * 50 * len(points)


def test_exact_search_matches_brute_force_across_blocks_and_batches(spark):
    points = (np.random.default_rng(5).integers(-3, 4, (150, 4)) / 3).astype(np.float32)
    df = vectors(spark, enumerate(points))
    quantized = np.floor(1024 * points.astype(float)).astype(int)
    inner_products = quantized @ quantized.T
    assert sorted(map(tuple, top_inner_products(df, df, block_rows=60).collect())) == [
        (query, rank, row, inner_products[query, row])
        for query in range(150)
        for rank, row in enumerate(
            brute_force_top_k(inner_products[query], query, 10), 1
        )
    ]


def test_exact_search_handles_edge_cases_and_clamps_overflowing_scores(spark):
    df = with_clashing_columns(
        vectors(
            spark,
            [*EDGE_CASE_VECTORS, (20, [1e30, 0]), (21, [-1e30, 0]), (22, [2.0**30, 1])],
        )
    )
    actual = sorted(top_inner_products(df, df.filter("vec_id = 0")).collect())
    expected = [
        (20, HIGHEST),
        (22, 2**50),
        (3, 2**21),
        (4, 2**21),
        (6, 0),
        (5, -(2**20)),
        (21, LOWEST),
    ]
    assert [(row.vec_id, row.score) for row in actual] == expected


@pytest.mark.parametrize("search", [nearest_neighbours, top_inner_products])
def test_search_returns_no_rows_for_empty_inputs_or_self_match(spark, search):
    empty_df = vectors(spark, [])
    single_df = vectors(spark, [(0, [1, 2])])
    assert [
        search(*dfs).collect()
        for dfs in [(empty_df, empty_df), (single_df, empty_df), (single_df, single_df)]
    ] == [[]] * 3
