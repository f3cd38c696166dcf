"""Test distributed row numbers, running totals and percentiles against pure Python implementations."""

from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate
from math import ceil, floor
from random import Random

import pytest

from spendsieve.operators.percentiles import Percentile, exact_percentiles
from spendsieve.operators.ranking import (
    top_n_per_group,
    with_position,
    with_running_totals,
)
from spendsieve.runtime import create_local_dataframe
from tests.support import values


@pytest.fixture(scope="module")
def records():
    """Generate skewed records with a hot key, a null key and many small groups. About a third of amounts are zero."""
    rng = Random(1)
    groups = (
        ["hot"] * 2500
        + [None] * 200
        + [f"g{size}" for size in range(1, 14) for _ in range(size)]
    )
    rng.shuffle(groups)

    def generate_amount() -> Decimal:
        return (
            Decimal(
                0
                if rng.random() < 0.33
                else rng.randrange(-500, 10 ** rng.randrange(1, 16))
            )
            / 100
        )

    return [(group, generate_amount(), row_id) for row_id, group in enumerate(groups)]


@pytest.fixture
def rows(spark, records, as_if_large):
    return create_local_dataframe(
        spark, records, "grp string, amount decimal(20,2), number int"
    )


def group_records(records) -> dict:
    groups = defaultdict(list)
    for group, amount, row_id in sorted(records, key=lambda record: record[1:]):
        groups[group].append((amount, row_id))
    return groups


def test_positions_are_globally_ordered_across_partitions(rows, records):
    ranked_df = with_position(rows, ["amount", "number"])
    sorted_ids = [
        row_id for _, _, row_id in sorted(records, key=lambda record: record[1:])
    ]
    assert values(ranked_df, "position", "number") == list(enumerate(sorted_ids, 1))


def test_skewed_value_is_split_across_partitions(rows, records):
    ranked_df = with_position(rows, ["amount", "number"])
    partition_sizes = values(
        ranked_df.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
        "count",
    )
    assert max(partition_sizes) < len(records) / 5


def test_positions_restart_in_each_group(rows, records):
    expected = {
        row_id: position
        for group in group_records(records).values()
        for position, (_, row_id) in enumerate(group, 1)
    }
    assert (
        dict(
            values(
                with_position(rows, ["amount", "number"], ["grp"]), "number", "position"
            )
        )
        == expected
    )


@pytest.mark.parametrize("count", [3, 1200])
def test_top_n_per_group(rows, records, count):
    expected = [
        row_id
        for group in group_records(records).values()
        for _, row_id in group[:count]
    ]
    assert sorted(
        values(top_n_per_group(rows, ["amount", "number"], ["grp"], count), "number")
    ) == sorted(expected)


def test_running_totals(rows, records):
    cumulative_sums = list(accumulate(sorted(amount for _, amount, _ in records)))
    running_totals_df = with_running_totals(
        rows, ["amount", "number"], {"so_far": "amount"}
    )
    actual = sorted(
        running_totals_df.select("position", "so_far", "so_far_left").collect()
    )
    assert actual == [
        (position, total, cumulative_sums[-1] - total)
        for position, total in enumerate(cumulative_sums, 1)
    ]


def interpolate_quantile(sorted_amounts: list[Decimal], quantile: float) -> Fraction:
    rank = Fraction(str(quantile)) * (len(sorted_amounts) - 1)
    low = Fraction(sorted_amounts[floor(rank)])
    high = Fraction(sorted_amounts[ceil(rank)])
    return low + (high - low) * (rank % 1)


def test_percentiles_are_exact_for_every_group_size(rows, records):
    quantiles = (0.0, 0.25, 0.5, 0.93, 1.0)
    percentile_specs = {
        f"p{n}": Percentile("amount", quantile, "decimal(26,6)")
        for n, quantile in enumerate(quantiles)
    }
    actual = {
        group: list(map(Fraction, percentiles))
        for group, *percentiles in exact_percentiles(
            rows, percentile_specs, ["grp"]
        ).collect()
    }
    assert actual == {
        group: [
            interpolate_quantile([amount for amount, _ in group_rows], quantile)
            for quantile in quantiles
        ]
        for group, group_rows in group_records(records).items()
    }


def test_percentiles_skip_nulls(spark):
    df = create_local_dataframe(
        spark,
        [(None, Decimal(1)), (None, None), (None, Decimal(2))],
        "a decimal(9,2), b decimal(9,2)",
    )
    percentile_specs = {name: Percentile(name, 0.5, "decimal(12,4)") for name in "ab"}
    assert values(exact_percentiles(df, percentile_specs), "a", "b") == [(None, 1.5)]
