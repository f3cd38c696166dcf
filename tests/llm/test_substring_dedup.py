"""Test suffix array construction and substring deduplication against brute-force implementations."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendsieve.llm.substring_dedup import remove_repeated_passages
from spendsieve.llm.suffix_array import suffix_array
from tests.llm.support import (
    assert_preserves_columns,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def assert_suffix_array_matches_brute_force(symbols: list[int]) -> None:
    padded = [0, *symbols, 0]
    sort_keys = [
        len(padded) + symbol if symbol else position
        for position, symbol in enumerate(padded)
    ]
    expected = sorted(range(len(padded)), key=lambda start: sort_keys[start:])
    assert suffix_array(np.array(padded, np.uint16)).tolist() == expected


@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=6), st.integers(1, 9)),
        max_size=20,
    )
)
@settings(max_examples=150, deadline=None, derandomize=True, database=None)
def test_suffix_array_sorts_repetitive_inputs(runs):
    assert_suffix_array_matches_brute_force(
        [symbol for pattern, repeats in runs for symbol in pattern * repeats]
    )


def test_suffix_array_sorts_pathological_inputs():
    previous, fibonacci = [1], [1, 2]
    while len(fibonacci) < 900:
        previous, fibonacci = fibonacci, fibonacci + previous
    thue_morse = [1 + position.bit_count() % 2 for position in range(1024)]
    natural_text = list(generate_text(np.random.default_rng(0), 500).encode())
    for symbols in (
        fibonacci,
        thue_morse,
        natural_text,
        [5] * 700,
        [*range(1, 257), *range(256, 0, -1)],
    ):
        assert_suffix_array_matches_brute_force(symbols)


def brute_force_dedup(rows: list[tuple], window: int) -> Counter:
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    results = Counter()
    for (doc_id, *_), text in zip(rows, texts):
        removed_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if window_counts[text[start : start + window]] > 1:
                removed_mask[start : start + window] = b"\1" * window
        spans = tuple(match.span() for match in re.finditer(b"\1+", removed_mask))
        results[
            doc_id,
            spans,
            bytes(
                byte for byte, is_removed in zip(text, removed_mask) if not is_removed
            ),
        ] += 1
    return results


def count_dedup_results(rows: list) -> Counter:
    return Counter(
        (row.doc_id, tuple(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in rows
    )


def test_removes_only_duplicate_passages_of_at_least_400_bytes(spark, as_if_large):
    rng = np.random.default_rng(1)
    random_strings = [
        "".join(rng.choice(list("abcdefgh"), size)) for size in (400, 399, 500, 450)
    ]
    exact, too_short, split, inner = random_strings
    passage = generate_text(rng, 300)
    texts = [
        f"1{exact}2",
        f"3{exact}4",
        f"5{too_short}6",
        f"7{too_short}8",
        split,
        split[:250],
        split[250:],
    ]
    texts += [
        f"é{inner}é middle è{inner}è",
        "z" * 400,
        "y" * 401,
        "ab" * 40_000,
        passage,
        passage,
    ]
    texts += [
        f"{generate_text(rng, n)} {passage[7 * n :]} {generate_text(rng, 50)}"
        for n in range(30)
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    result = remove_repeated_passages(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    assert count_dedup_results(result) == brute_force_dedup(rows, 400)
    text_by_id = {row.doc_id: row.kept_text for row in result}
    assert [text_by_id[n] for n in (0, 2, 4, 7, 8, 9)] == [
        "12",
        texts[2],
        split,
        "é� middle è�",
        texts[8],
        "",
    ]
    assert_preserves_columns(result)


@pytest.mark.parametrize(("window", "bucket_bytes"), [(25, 3000), (3, 400)])
def test_dedup_matches_brute_force_with_skewed_anchors_and_many_buckets(
    spark, window, bucket_bytes
):
    rng = np.random.default_rng(2)

    def generate_noise(length_limit: int) -> str:
        return "".join(
            rng.choice(
                list("ab" if window > 3 else "abcdefghijklmnop"),
                rng.integers(length_limit),
            )
        )

    rows = [
        (n, f"{generate_noise(14)}a common phrase{generate_noise(14)}")
        for n in range(400)
    ]
    result = remove_repeated_passages(
        documents(spark, rows), window, bucket_bytes
    ).collect()
    assert count_dedup_results(result) == brute_force_dedup(rows, window)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
