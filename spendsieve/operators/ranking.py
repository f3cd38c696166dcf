"""Row numbers and running totals for inputs or groups too large for one task.

A window would sort each group in a single task. Here the rows are range-partitioned, sorted and materialized. Each
partition numbers its own rows, then adds an offset derived from the row counts of the preceding partitions.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number

from spendsieve.operators.lookups import join_lookup
from spendsieve.runtime import create_local_dataframe, materialize

SortOrder = Sequence[Column | str]


def _with_partition_and_row_ids(materialized: DataFrame) -> DataFrame:
    return materialized.selectExpr(
        "*", "spark_partition_id() AS _part", "monotonically_increasing_id() AS _row"
    )


def _summarize_runs(indexed: DataFrame, keys: Sequence[str]) -> DataFrame:
    return indexed.groupBy(*keys).agg(
        F.expr("min(_row) AS _first"), F.expr("count(*) AS _rows")
    )


def _partition_lookup_sql(offsets: Mapping[int, object]) -> str:
    """Build a SQL expression that looks up the offset for the row's partition."""
    return f"array({', '.join(str(offsets.get(partition_id, 0)) for partition_id in range(max(offsets, default=0) + 1))})[_part]"


def number_rows(
    materialized: DataFrame,
    name: str,
    run_keys: Sequence[str] = (),
    start: int = 1,
    observed: DataFrame | None = None,
) -> DataFrame:
    """Assign consecutive row numbers to a materialized DataFrame without sorting it.

    Rows are numbered in stored order. If ``run_keys`` are given, they must identify contiguous runs of rows (such as
    file blocks), and runs are numbered in key order. ``observed`` may supply the same rows with an observation
    attached; it is used for the counting pass, so that pass also collects the observed metrics.
    """
    indexed = _with_partition_and_row_ids(materialized)
    keys = [*run_keys, "_part"]
    if observed is not None:
        # Spark prunes an empty stage from the plan, along with its observation. A placeholder row prevents that.
        placeholder = materialized.sparkSession.range(1, numPartitions=1).select()
        observed = _with_partition_and_row_ids(observed).unionByName(
            placeholder, allowMissingColumns=True
        )
    runs = _summarize_runs(indexed if observed is None else observed, keys)
    offsets = []
    for *key, first_row_id, row_count in sorted(
        run for run in runs.collect() if run._part is not None
    ):
        offsets.append((*key, start - first_row_id))
        start += row_count
    partition_offsets = {partition_id: offset for *_, partition_id, offset in offsets}
    if len(partition_offsets) == len(offsets):
        return indexed.selectExpr(
            *materialized.columns,
            f"_row + {_partition_lookup_sql(partition_offsets)} AS {name}",
        )
    offset_lookup = create_local_dataframe(
        materialized.sparkSession,
        offsets,
        runs.schema[: len(keys)].add("_shift", "long"),
    )
    return join_lookup(indexed, offset_lookup, keys).selectExpr(
        *materialized.columns, f"_row + _shift AS {name}"
    )


def with_position(
    df: DataFrame, order: SortOrder, by: Sequence[str] = (), name: str = "position"
) -> DataFrame:
    """Sort by group and then ``order``, and number the rows from 1 in each group. ``order`` must break all ties."""
    materialized = materialize(df.orderBy(*by, *order))
    if not by:
        return number_rows(materialized, name)
    indexed = _with_partition_and_row_ids(materialized)
    keys = [*by, "_part"]
    cumulative_count = F.sum("_rows").over(Window.partitionBy(*by).orderBy("_part"))
    offsets = _summarize_runs(indexed, keys).select(
        *keys, (cumulative_count - F.expr("_rows + _first - 1")).alias("_shift")
    )
    return join_lookup(indexed, offsets, keys).selectExpr(
        *df.columns, f"_row + _shift AS {name}"
    )


def with_window_position(
    df: DataFrame, order: SortOrder, by: Sequence[str] = ()
) -> DataFrame:
    """Number rows like ``with_position``, but with a plain window function.

    Use for groups whose size does not grow with the facts, such as channels or channel-days.
    """
    ranked = df.withColumn(
        "position",
        row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("long"),
    )
    return ranked.sortWithinPartitions(*by, "position")


def top_n_per_group(
    df: DataFrame, order: SortOrder, by: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their position.

    Up to ``windowGroupLimitThreshold``, Spark applies the limit on the map side, so the window processes few rows
    regardless of group size.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return with_position(df, order, by).filter(f"position <= {n}")
    ranked = df.withColumn(
        "position", row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(f"position <= {n}").withColumn(
        "position", F.expr("bigint(position)")
    )


def with_running_totals(
    df: DataFrame, order: SortOrder, totals: Mapping[str, str]
) -> DataFrame:
    """Add ``position`` and, for each ``name: column`` in ``totals``, the column's inclusive cumulative sum.

    The columns must not contain nulls. ``<name>_left`` holds their sum over all later positions.
    """
    indexed = _with_partition_and_row_ids(materialize(df.orderBy(*order)))
    sum_inputs = {"position": "1L", **totals}
    partition_totals = indexed.groupBy("_part").agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_inputs.items())
    )
    sorted_partitions = sorted(partition_totals.collect())

    running_exprs, remaining_exprs = [], []
    for name, expr in sum_inputs.items():
        *prefix_sums, grand_total = accumulate(
            (partition[name] for partition in sorted_partitions), initial=0
        )
        offset = _partition_lookup_sql(
            {
                partition["_part"]: prefix_sum
                for partition, prefix_sum in zip(sorted_partitions, prefix_sums)
            }
        )
        running_exprs.append(
            f"{offset} + sum({expr}) OVER (PARTITION BY _part ORDER BY _row) AS {name}"
        )
        remaining_exprs.append(f"{grand_total} - {name} AS {name}_left")
    # Repartition by ID, since hash partitioning would send several partitions to the same task.
    repartitioned = indexed.repartitionById(max(len(sorted_partitions), 1), "_part")
    return repartitioned.selectExpr(*df.columns, *running_exprs).selectExpr(
        "*", *remaining_exprs
    )
