"""Filtering on columns that are expensive to compute."""

from pyspark.sql import DataFrame


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter rows by a SQL condition on already computed columns, preventing predicate pushdown.

    Spark would push a plain filter down to the scan and re-parse each field for every reference to it. Exploding to
    zero or one row has the same effect as a filter, but is not pushed down by the optimizer.
    """
    return df.selectExpr(
        "*", f"explode(CASE WHEN {condition} THEN array(true) END) AS _passes"
    ).drop("_passes")
