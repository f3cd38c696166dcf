"""Test that shards are contiguous, balanced and numbered without gaps."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from spendsieve.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    assert_preserves_columns,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import values


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(0)
    return [
        (int(doc_id), generate_text(rng, rng.integers(1, 300)))
        for doc_id in rng.permutation(400)
    ]


def test_shard_boundaries_follow_prefix_sums(spark, rows):
    all_rows = rows + edge_case_rows()
    result = assign_shards(
        with_clashing_columns(documents(spark, all_rows)), 5
    ).collect()
    result.sort(key=lambda row: (row.shard, row.slot))
    assert Counter((row.doc_id, row.text) for row in result) == Counter(
        row[:2] for row in all_rows
    )
    assert [row.doc_id for row in result] == [
        None,
        None,
        *sorted(row[0] for row in all_rows if row[0] is not None),
    ]

    sizes = [len((row.text or "").encode()) + 1 for row in result]
    shards = [
        (2 * end - size) * 5 // (2 * sum(sizes))
        for size, end in zip(sizes, accumulate(sizes))
    ]
    slots = [index - shards.index(shard) for index, shard in enumerate(shards)]
    assert [(row.size, row.shard, row.slot) for row in result] == list(
        zip(sizes, shards, slots)
    )
    assert_preserves_columns(result, "size", "shard", "slot")


def test_distributes_duplicate_rows_across_partitions_and_shards(spark):
    sharded_df = assign_shards(
        spark.range(8000, numPartitions=16).selectExpr(
            "7L AS doc_id", "'same' AS text"
        ),
        4,
    )
    assignments = values(
        sharded_df.selectExpr("*", "spark_partition_id() AS task"),
        "shard",
        "slot",
        "task",
    )
    assert sorted(row[:2] for row in assignments) == [
        (shard, slot) for shard in range(4) for slot in range(2000)
    ]
    assert max(Counter(task for *_, task in assignments).values()) <= 2000


def test_written_shards_are_ordered_and_balanced_by_bytes(spark, rows, tmp_path):
    write_shards(documents(spark, rows), str(tmp_path / "shards"), 3)
    files = [
        sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet")) for shard in range(3)
    ]
    shards = [
        [
            text
            for file in shard_files
            for text in pq.read_table(file)["text"].to_pylist()
        ]
        for shard_files in files
    ]
    assert sum(shards, []) == [text for _, text in sorted(rows)]
    shard_sizes = [sum(len(text.encode()) + 1 for text in shard) for shard in shards]
    assert max(abs(size - np.mean(shard_sizes)) for size in shard_sizes) <= max(
        len(text.encode()) + 1 for _, text in rows
    )


@pytest.mark.parametrize(
    ("texts", "places"), [([], []), ([None, ""], [(2, 0), (6, 0)])]
)
def test_fewer_rows_than_shards(spark, texts, places):
    assert (
        sorted(
            values(
                assign_shards(documents(spark, enumerate(texts)), 8), "shard", "slot"
            )
        )
        == places
    )
