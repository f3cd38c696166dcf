"""Joins between a large DataFrame and a lookup table of unknown size, where the join keys may be skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from spendsieve.runtime import materialize_with_metrics

BROADCAST_LIMIT_SETTING = "spark.spendsieve.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024


def join_null_safe(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so null keys match each other as they do in ``groupBy``."""
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = (
        f"{key} {'<=>' if df.schema[key].nullable else '='} {alias}"
        for key, alias in aliases.items()
    )
    return df.join(
        lookup.withColumnsRenamed(aliases), expr(" AND ".join(join_conditions)), how
    ).drop(*aliases.values())


class Lookup:
    """A lookup table, materialized and sized once, for joins on ``keys``. Nested columns are not supported.

    Any named aggregates in ``metrics`` are computed in the same pass and stored in ``measured``.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], *metrics: Column):
        string_sizes = [
            f"coalesce(octet_length({name}), 0)"
            for name, data_type in table.dtypes
            if data_type == "string"
        ]
        row_size = " + ".join([f"{16 * (len(table.columns) + 1)}L", *string_sizes])
        table_size = expr(f"coalesce(sum({row_size}), 0) AS bytes")
        self.table, self.measured = materialize_with_metrics(
            table, table_size, *metrics
        )
        broadcast_limit = int(
            table.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
            )
        )
        self.is_small = self.measured["bytes"] <= broadcast_limit
        self.keys = keys

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Apply ``join_null_safe`` in one pass over ``df``. Supports inner joins and all left join types.

        A small table is broadcast. A large one uses a sort-merge join, where adaptive query execution splits the rows
        of a skewed key across several tasks, even if the rows are identical.
        """
        return join_null_safe(
            df,
            self.table.hint("broadcast" if self.is_small else "merge"),
            self.keys,
            how,
        )


def join_lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a single-use ``Lookup``."""
    return Lookup(table, keys).join(df, how)


def attach_group_metrics(
    df: DataFrame, metrics: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add each group's metrics to its rows. Without ``by``, ``metrics`` must be one row and is added as literals."""
    if by:
        return join_lookup(df, metrics, by)
    (metrics_row,) = metrics.collect()
    return df.withColumns(
        {
            name: lit(metrics_row[name]).cast(data_type)
            for name, data_type in metrics.dtypes
        }
    )
