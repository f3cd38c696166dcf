"""Decimal arithmetic for reported metrics. Decimal casts round half away from zero."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide
from pyspark.sql.types import DecimalType

from spendsieve.schema import MONEY_TYPE, RATE_TYPE


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def money_sum(amount_col: Column | str) -> Column:
    """Return the exact sum of a monetary column, or null if there are no rows."""
    return F.sum(amount_col).cast(MONEY_TYPE)


def money_sum_by_type(df: DataFrame, amount_col: str) -> Column:
    """Compute ``money_sum`` for a column of ``df``, using integer arithmetic if it has fact-level precision.

    Spark sums these decimals as BigDecimal, which nearly doubles scan time. Cent values of up to 15 digits round-trip
    through a double exactly, and summing the high and low bits separately avoids overflow for any reportable total.
    """
    data_type = df.schema[amount_col].dataType
    if not (
        isinstance(data_type, DecimalType)
        and data_type.scale == 2
        and data_type.precision <= 15
    ):
        return money_sum(amount_col)
    cents = f"bigint(rint(double({amount_col}) * 100))"
    total_cents = f"CAST(sum(shiftright({cents}, 12)) AS decimal(19,0)) * 4096 + sum({cents} & 4095)"
    return expr(f"CAST(({total_cents}) * 0.01 AS {MONEY_TYPE})")


def money_sum_or_zero(amount_col: str, where: str = "true") -> Column:
    """Return the exact sum over rows matching the SQL predicate ``where``, or 0 if none match."""
    return expr(
        f"CAST(coalesce(sum({amount_col}) FILTER (WHERE {where}), 0) AS {MONEY_TYPE})"
    )


def ratio(
    numerator: Column | str, denominator: Column | str, result_type: str = RATE_TYPE
) -> Column:
    """Return a ratio of amounts or counts rounded to ``result_type``, or null if the denominator is zero.

    Nested sums have such high precision that Spark would keep only six decimal places of the quotient, double-rounding
    1.0000496 to 1.000050 and then 1.0001. Casting both operands to a narrower type first keeps eighteen.
    """
    return try_divide(
        _column(numerator).cast(MONEY_TYPE), _column(denominator).cast(MONEY_TYPE)
    ).cast(result_type)


def unrounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return a ratio as a double, or null if the denominator is zero."""
    return try_divide(
        _column(numerator).cast("double"), _column(denominator).cast("double")
    )


def percent_change(current: str, prior: str) -> Column:
    """Return the percent change between two rates to two decimal places; null if either is null or ``prior`` is 0."""
    return expr(
        f"CAST(round(try_divide({current} - {prior}, {prior}), 4) * 100 AS decimal(24,2))"
    )


def gap_below(threshold: str, rate: str) -> Column:
    """Return the unrounded threshold minus the rate, rounded to four decimal places."""
    return expr(f"CAST({threshold} - {rate} AS {RATE_TYPE})")
