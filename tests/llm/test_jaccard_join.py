"""Test near-duplicate clustering against a brute-force all-pairs Jaccard comparison."""

import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from spendsieve.llm import jaccard_join
from spendsieve.llm.components import connected_components
from spendsieve.llm.corpus import choose_row_key
from spendsieve.llm.jaccard_join import (
    choose_prefix_boundary,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from spendsieve.llm.shingles import FREQUENCY_SHIFT, MAX_FREQUENCY, build_shingle_sets
from spendsieve.runtime import create_local_dataframe
from tests.llm.support import (
    assert_preserves_columns,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
    extract_words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_clusters(
    rows: list[tuple], width: int = 5, percent: int = 80
) -> Counter:
    word_lists = [
        extract_words((row[1] or "").translate(ASCII_LOWERCASE_TABLE)) for row in rows
    ]
    shingle_sets = [
        {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in word_lists
    ]
    labels = list(range(len(rows)))
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            old_label = labels[right]
            labels = [labels[left] if label == old_label else label for label in labels]
    min_doc_ids = {}
    for doc_id, label in sorted(
        (row[0], label) for row, label in zip(rows, labels) if row[0] is not None
    ):
        min_doc_ids.setdefault(label, doc_id)
    return Counter(
        (row[0], len(shingles), min_doc_ids.get(label))
        for row, shingles, label in zip(rows, shingle_sets, labels)
    )


@pytest.fixture(scope="module")
def rows():
    """Generate groups of texts, each an edit of an earlier one, so similarity edges form chains near the threshold."""
    rng, texts = np.random.default_rng(0), []
    for length, num_variants in [
        (6, 8),
        (12, 15),
        (30, 25),
        (60, 40),
        (70, 90),
        (400, 12),
    ]:
        variants = [generate_text(rng, length).split()]
        for _ in range(num_variants):
            words = list(variants[rng.integers(len(variants))])
            for _ in range(rng.integers(1, 2 + length // 45)):
                pos = rng.choice(
                    [0, len(words), rng.integers(len(words) + 1)], p=[0.15, 0.15, 0.7]
                )
                words[pos : pos + rng.integers(3)] = generate_text(
                    rng, rng.integers(3)
                ).split()
            variants.append(words)
        texts += map(" ".join, variants)
    chain_words = [f"w{n}" for n in range(40)]
    texts += [" ".join(chain_words[start : start + 13]) for start in range(12)]
    texts += [" ".join(chain_words[26 : 36 + n]) for n in (0, 2)]
    texts += [
        "Tiny TEXT",
        "tiny\ttext\n",
        "text tiny",
        "Été",
        "été",
        texts[0],
        texts[100],
    ]
    return [*zip(rng.permutation(len(texts)).tolist(), texts)]


@pytest.mark.parametrize(
    ("width", "percent", "tuning"),
    [
        (5, 80, {"boundary": 0, "tile_sets": 6}),
        (5, 80, {"boundary": 200, "bucket_shingles": 1000}),
        (2, 50, {"boundary": 9}),
    ],
)
def test_clusters_match_brute_force_across_prefix_boundaries(
    spark, rows, width, percent, tuning
):
    actual = cluster_near_duplicates(
        documents(spark, rows), width, percent, **tuning
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force_clusters(rows, width, percent)


def test_edge_cases_match_brute_force_with_cost_based_boundary(
    spark, rows, as_if_large
):
    all_rows = [*rows, *edge_case_rows(), (None, rows[3][1])]
    actual = cluster_near_duplicates(
        with_clashing_columns(documents(spark, all_rows))
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force_clusters(all_rows)


def test_keeps_one_document_per_cluster(spark):
    text = generate_text(np.random.default_rng(1), 200)
    duplicates = [(5, text), (3, f"{text} more"), (None, text), (8, f"more {text}")]
    result = drop_near_duplicates(
        with_clashing_columns(documents(spark, duplicates + edge_case_rows()))
    ).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(
        {duplicates[1], *(row[:2] for row in edge_case_rows())}
    )
    assert_preserves_columns(result)


def test_shingle_shared_by_all_documents_has_same_token_across_buckets(spark):
    docs = spark.range(600).selectExpr(
        "id AS doc_id", "concat('a b c d e ', id div 2) AS text"
    )
    shared = build_shingle_sets(
        docs, choose_row_key(docs), 5, 80, bucket_shingles=500
    ).shared.collect()
    assert len(shared) == 300 and len({row.tokens[1] for row in shared}) == 1
    assert {
        tuple(token >> FREQUENCY_SHIFT for token in row.tokens) for row in shared
    } == {(2, MAX_FREQUENCY)}


def test_duplicate_rows_do_not_inflate_shingle_set(spark):
    docs = spark.range(3000).selectExpr(
        "least(id, 1) AS doc_id", "'a b c d e f' AS text"
    )
    assert [
        len(row.tokens)
        for row in build_shingle_sets(
            docs, choose_row_key(docs), 5, 80
        ).shared.collect()
    ] == [2]


@pytest.mark.parametrize("copies", [50, 500])
def test_near_duplicates_pair_with_hub_only_on_prefix_subsets(
    spark, monkeypatch, copies
):
    sets_df = spark.range(copies).selectExpr(
        "id AS key", "100L AS size", "sequence(1L, 95L) AS tokens"
    )
    signatures = jaccard_join._generate_signatures(
        jaccard_join._with_prefix(sets_df, 80), boundary=50
    )
    monkeypatch.setattr(type(sets_df), "distinct", lambda df: df)
    # A match must share 89 of the 95 tokens, so its first two shared tokens are among the first 8: C(8, 2) = 28 subsets.
    assert jaccard_join._generate_candidates(signatures, 80).count() == 28 * (
        copies - 1
    )


def test_finds_edge_when_second_shared_token_is_at_last_possible_position(spark):
    shared = [1, *range(100, 179)]
    token_sets = [
        (1, 80, shared),
        (2, 100, sorted([*shared, *range(2, 22)])),
        (3, 101, sorted([*shared, *range(30, 51)])),
    ]
    edges = jaccard_join._build_similarity_edges(
        create_local_dataframe(
            spark, token_sets, "key long, size long, tokens array<long>"
        ),
        80,
        50,
        8,
    )
    assert {frozenset(edge) for edge in edges.collect()} == {frozenset({1, 2})}


def test_prefix_boundary_increases_with_posting_list_length():
    def get_boundary(list_length: int) -> int:
        return choose_prefix_boundary(
            [(length, 10, 10 * length * list_length) for length in range(1, 100)]
        )

    assert (
        choose_prefix_boundary([])
        == 0
        < get_boundary(2)
        < get_boundary(200)
        < get_boundary(20_000)
        == 99
    )


def test_long_shuffled_chain_forms_one_component(spark):
    chain = np.random.default_rng(2).permutation(60).tolist()
    edges = create_local_dataframe(
        spark,
        [*zip(chain, chain[1:]), (100, 101), (101, 100), (7, 7)],
        "a long, b long",
    )
    assert dict(connected_components(edges).collect()) == {
        **dict.fromkeys(range(1, 60), 0),
        101: 100,
    }


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
