"""Test that broadcast and shuffle lookup joins return the same rows and handle skewed join keys."""

import pytest
from pyspark.sql.functions import expr

from spendsieve.operators.lookups import BROADCAST_LIMIT_SETTING, Lookup, join_lookup
from tests.support import assert_same_rows, settings, values

ROWS = 6000


@pytest.fixture
def rows(spark):
    """Create a skewed DataFrame where 50% of rows have key 0 and 10% have a null key."""
    return spark.range(ROWS).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 != 1 THEN id END AS key"
    )


@pytest.fixture
def table(spark):
    return spark.range(-1, ROWS // 2).selectExpr(
        "nullif(id, -1) AS key", "explode(array('a', 'b')) AS label"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_shuffle_join_matches_native_null_safe_join(rows, table, how, as_if_large):
    expected_df = rows.join(table, rows.key.eqNullSafe(table.key), how).drop(table.key)
    assert_same_rows(
        join_lookup(rows, table, ["key"], how).collect(), expected_df.collect()
    )


def test_skewed_key_with_identical_rows_is_split_across_tasks(
    spark, table, as_if_large
):
    skewed_df = spark.range(50 * ROWS, numPartitions=16).selectExpr(
        f"if(id % 10 = 1, id % {ROWS}, 0) AS key"
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        padded_df = skewed_df.selectExpr(
            "key", "repeat(sha1(string(key)), if(key = 0, 20, 0)) AS text"
        )
        joined_df = join_lookup(padded_df, table, ["key"])
        grouped_by_task = joined_df.selectExpr(
            "spark_partition_id() AS task", "key", "text"
        ).groupBy("task")
        hot_key_counts = values(
            grouped_by_task.agg(expr("count_if(text > '0') AS hot")), "hot"
        )
    assert max(hot_key_counts) < sum(hot_key_counts) / 3


def test_large_join_side_is_scanned_once(spark, rows, table, as_if_large):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    join_lookup(rows.mapInArrow(count_rows, rows.schema), table, ["key"]).collect()
    assert rows_read.value == ROWS


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    with settings(spark, {BROADCAST_LIMIT_SETTING: "5000"}):
        lookup_dfs = (
            spark.range(10).selectExpr("id", f"repeat('x', {length}) AS text")
            for length in (10, 1000)
        )
        small_lookup, large_lookup = (Lookup(df, ["id"]) for df in lookup_dfs)
    assert small_lookup.is_small and not large_lookup.is_small
