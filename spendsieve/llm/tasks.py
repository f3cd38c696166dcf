"""Helpers for running NumPy and Arrow code in Spark tasks on size-limited batches."""

import sys
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]
Result = TypeVar("Result")

# Text operators need up to 40x the batch size in working memory, so Spark's default of 64 MiB is too large.
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "2m"


def _configure_session(spark: SparkSession) -> None:
    """Pickle this package by value so it ships with tasks, and limit the Arrow batch size unless already configured."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def _call_and_release_memory(func: Callable[..., Result], *batches: object) -> Result:
    """Call ``func``, then release unused memory to the OS so that idle workers do not retain it."""
    result = func(*batches)
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    return result


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Result]
) -> Callable[[], Result]:
    """Wrap ``factory`` so that each Python worker caches its result across tasks, for as long as tasks use it."""
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Result:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function over Arrow arrays as a Spark UDF."""
    _configure_session(spark)
    return arrow_udf(
        lambda *arrays: _call_and_release_memory(func, *arrays), return_type
    )


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of record batches."""
    _configure_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each record batch. It may return any number of rows."""
    return map_partitions(
        df,
        lambda batches: (_call_and_release_memory(func, batch) for batch in batches),
        schema,
    )


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller is responsible for limiting group size."""
    _configure_session(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(
        lambda group: _call_and_release_memory(func, group), schema
    )


def map_buckets(
    df: DataFrame, buckets: int, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run ``map_groups`` on the zero-based ``bucket`` column, with exactly one task per bucket."""
    partitioned = df.withColumn("bucket", col("bucket").cast("int")).repartitionById(
        buckets, "bucket"
    )
    return map_groups(partitioned, ["bucket"], func, schema)


def map_cogrouped_buckets(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``bucket`` and apply ``func`` to each pair of groups. Either side may be empty."""
    _configure_session(left.sparkSession)
    cogrouped = left.groupBy("bucket").cogroup(right.groupBy("bucket"))
    return cogrouped.applyInArrow(
        lambda left_group, right_group: _call_and_release_memory(
            func, left_group, right_group
        ),
        schema,
    )
