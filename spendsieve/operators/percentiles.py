"""Exact percentiles of decimal columns, in two scans and without sorting the rows.

Spark's built-in exact ``percentile`` collects every distinct value of a group in one task and returns doubles. Here
the first scan builds a histogram and finds the few buckets that contain the target ranks; the second scan counts the
occurrences of each value in only those buckets. Both scans use map-side aggregation, so even a heavily skewed value
costs one record per task.

Values are bucketed by their square root. Decimals have a fixed scale, so both the number of buckets and the distinct
values per bucket are bounded in proportion to the square root of the largest value, regardless of row count: amounts
of up to ten billion produce at most a million buckets of at most two million distinct values each.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from spendsieve.operators.lookups import join_lookup


@dataclass(frozen=True)
class Percentile:
    """The value of ``column`` at zero-based rank ``fraction * (n - 1)``, interpolated linearly; nulls are skipped."""

    column: str
    fraction: float
    result_type: str


def _bucket_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Explode to one row per non-null column value, with the column index (``_column``) and histogram ``_bucket``."""
    double_casts = ", ".join(f"double({column})" for column in columns)
    return (
        df.selectExpr(
            *by, *columns, f"posexplode(array({double_casts})) AS (_column, _size)"
        )
        .filter("_size IS NOT NULL")
        .selectExpr("*", "floor(10 * signum(_size) * sqrt(abs(_size))) AS _bucket")
    )


def _locate_interpolation_bounds(
    bucketed: DataFrame,
    columns: Sequence[str],
    percentiles: Mapping[str, Percentile],
    by: Sequence[str],
) -> DataFrame:
    """Find the bucket, in-bucket ``_offset`` and ``_weight`` of each percentile's lower and upper bound (``_side``)."""
    partition_clause = f"PARTITION BY {', '.join([*by, '_column'])}"
    bound_literals = ", ".join(
        f"('{name}', {columns.index(percentile.column)}, {percentile.fraction:.4f}BD, {side})"
        for name, percentile in percentiles.items()
        for side in (0, 1)
    )
    return (
        bucketed.groupBy(*by, "_column", "_bucket")
        .agg(expr("count(*) AS _rows"))
        .selectExpr(
            "*",
            f"sum(_rows) OVER ({partition_clause} ORDER BY _bucket) - _rows AS _before",
            f"sum(_rows) OVER ({partition_clause}) - 1 AS _last_rank",
        )
        .selectExpr(
            "*",
            f"inline(array({bound_literals})) AS (_name, _wanted_column, _fraction, _side)",
        )
        .selectExpr(
            "*",
            "bigint(_fraction * _last_rank) + _side - _before AS _offset",
            "CAST(abs(1 - _side - _fraction * _last_rank % 1) AS decimal(5,4)) AS _weight",
        )
        .filter(
            "_column = _wanted_column AND _offset >= 0 AND _offset < _rows AND _weight > 0"
        )
        .selectExpr(*by, "_column", "_bucket", "_name", "_side", "_offset", "_weight")
    )


def exact_percentiles(
    df: DataFrame, percentiles: Mapping[str, Percentile], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact percentiles per group, with one output column for each entry in ``percentiles``.

    Returns one row per group that has a non-null value, or exactly one row without ``by``. Values and fractions may
    have up to four decimal places. ``df`` is scanned twice, so it should be materialized.
    """
    columns = sorted({percentile.column for percentile in percentiles.values()})
    bucketed = _bucket_values(df, columns, by)
    bounds = _locate_interpolation_bounds(bucketed, columns, percentiles, by)
    if by:
        candidates = join_lookup(bucketed, bounds, [*by, "_column", "_bucket"])
    else:
        # Safe to broadcast: at most two rows per percentile.
        candidates = bucketed.join(broadcast(bounds), ["_column", "_bucket"])

    bound_keys = [*by, "_name", "_side"]
    value_expr = expr(f"array({', '.join(columns)})[_column] AS _value")
    value_counts = candidates.groupBy(
        *bound_keys, "_offset", "_weight", value_expr
    ).agg(expr("count(*) AS _rows"))
    interpolation_exprs = (
        expr(
            f"CAST(sum(_value * _weight) FILTER (WHERE _name = '{name}') AS {percentile.result_type}) AS {name}"
        )
        for name, percentile in percentiles.items()
    )
    return (
        value_counts.selectExpr(
            "*",
            f"sum(_rows) OVER (PARTITION BY {', '.join(bound_keys)} ORDER BY _value) AS _through",
        )
        .filter("_offset >= _through - _rows AND _offset < _through")
        .groupBy(*by)
        .agg(*interpolation_exprs)
    )
