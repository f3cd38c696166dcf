"""Test that source mixing meets its targets, fills fixed-size blocks and maintains the weights throughout the output."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from spendsieve.llm.mixing import plan_mix, allocate_source_targets
from tests.llm.support import (
    assert_preserves_columns,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
    extract_words,
)
from tests.support import recorded_plans

BLOCK = 50


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    sources = ["big"] * 200 + ["Mid"] * 60 + ["é"] * 30 + ["tiny"]
    return [
        (n, generate_text(rng, rng.integers(1, 120)), source)
        for n, source in enumerate(sources)
    ] + edge_case_rows()


@pytest.fixture(scope="module")
def mix(spark, rows):
    return plan_mix(
        with_clashing_columns(documents(spark, rows)), (5, 2, 1), block_words=BLOCK
    )


@pytest.mark.parametrize(
    ("sizes", "weights", "targets"),
    [
        ([40, 40], [3, 1], [60, 20]),
        ([1, 10, 89], [5, 2, 1], [3, 30, 67]),
        ([0, 50], [9, 1], [0, 50]),
        ([1, 99], [1, 0], [3, 0]),
        ([], [], []),
    ],
)
def test_redistributes_shortfall_from_small_sources(sizes, weights, targets):
    assert allocate_source_targets(sizes, weights, sum(sizes), 3) == targets


def test_each_source_meets_target_with_evenly_sampled_documents(mix, rows):
    usage = mix.usage().collect()
    by_source = defaultdict(list)
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (doc_id, len(extract_words(text))) for doc_id, text, _ in rows
    )
    for row in usage:
        by_source[row.source].append(row)
    sources = ["Mid", "big", "odd", "tiny", "é", None]
    sizes = [sum(row.size for row in by_source[source]) for source in sources]
    for source, size, target in zip(
        sources, sizes, allocate_source_targets(sizes, [5, 2, 1] * 2, sum(sizes), 3)
    ):
        assert {(row.source_size, row.target) for row in by_source[source]} == {
            (size, float(target))
        }
        assert sum(row.taken for row in by_source[source]) == round(target)
        epochs = [row.taken / row.size for row in by_source[source] if row.size]
        assert (
            max(epochs) <= min(3, min(epochs) + 1)
            and sum(not count.is_integer() for count in epochs) <= 1
        )


def test_blocks_are_full_and_follow_golden_ratio_sequence(mix):
    chunks = mix.pieces.orderBy("slot", "place").collect()
    blocks = defaultdict(list)
    for chunk in chunks:
        assert chunk.place == sum(previous.words for previous in blocks[chunk.slot])
        assert 0 <= chunk.first_word < chunk.first_word + chunk.words <= chunk.size
        blocks[chunk.slot].append(chunk)
    sources = ["Mid", "big", "odd", "tiny", "é", None]
    assert all(len({chunk.source for chunk in block}) == 1 for block in blocks.values())
    assert sum(
        sum(chunk.words for chunk in block) != BLOCK for block in blocks.values()
    ) <= len(sources)

    quotas = np.array(
        [
            sum(chunk.words for chunk in chunks if chunk.source == source)
            for source in sources
        ]
    )
    source_by_slot = {
        slot: sources.index(block[0].source)
        for slot, block in blocks.items()
        if slot < quotas.sum() / BLOCK
    }
    points = (np.array(list(source_by_slot)) + 1) * (5**0.5 - 1) / 2 % 1
    assert (
        list(source_by_slot.values())
        == np.searchsorted(quotas.cumsum() / quotas.sum(), points).tolist()
    )
    running_counts = np.eye(len(sources))[list(source_by_slot.values())].cumsum(axis=0)
    assert (
        np.abs(
            running_counts
            - np.outer(np.arange(len(source_by_slot)) + 1, quotas / quotas.sum())
        ).max()
        < 4
    )


def test_whole_documents_match_rounded_usage_and_slot_order(mix):
    usage = mix.usage().collect()
    mixed = mix.documents().collect()
    expected_counts = Counter()
    for row in usage:
        expected_counts[row.doc_id] += (
            (2 * row.taken + row.size) // (2 * row.size) if row.size else 0
        )
    assert Counter(row.doc_id for row in mixed) == +expected_counts
    first_slots = {row.doc_id: row.first_slot for row in usage}
    slots = [
        first_slots[doc_id]
        for doc_id in dict.fromkeys(row.doc_id for row in mixed)
        if doc_id in range(9000)
    ]
    assert slots == sorted(slots)
    assert_preserves_columns(mixed)


def test_mix_depends_on_seed_but_not_input_order(spark, mix, rows):
    docs = with_clashing_columns(documents(spark, rows[::-1])).repartition(5)
    same_seed_usage, other_seed_usage = (
        plan_mix(docs, (5, 2, 1), block_words=BLOCK, seed=seed).usage().collect()
        for seed in (0, 1)
    )
    assert (
        Counter(other_seed_usage)
        != Counter(same_seed_usage)
        == Counter(mix.usage().collect())
    )


def test_counts_all_duplicate_rows_and_does_not_sample_unlisted_sources(spark):
    docs = spark.range(10_000).selectExpr(
        "1L AS doc_id", "'a b' AS text", "if(id < 9000, 'wanted', 'other') AS source"
    )
    usage = plan_mix(docs, {"wanted": 1}).usage().groupBy("source", "taken").count()
    assert sorted(map(tuple, usage.collect())) == [
        ("other", 0, 1000),
        ("wanted", 2, 8000),
        ("wanted", 4, 1000),
    ]


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    empty_mix = plan_mix(documents(spark, enumerate(texts)), (1,))
    assert [(row.target, row.taken) for row in empty_mix.usage().collect()] == [
        (0, 0)
    ] * len(texts)
    assert empty_mix.documents().collect() == []


def test_slot_assignment_uses_single_python_eval_node(spark, rows):
    with recorded_plans() as plans:
        plan_mix(documents(spark, rows), (5, 2, 1), block_words=BLOCK)
    assert sum(plan.count("ArrowEvalPython") for plan in plans) == 1
