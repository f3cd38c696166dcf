"""Validate and parse raw feed text into typed facts. Every cleaning step is a projection, so none needs a shuffle.

A raw feed has the 14 fields as strings, plus any row identifier columns. A row is rejected for the first of:

- ``missing``: a field is null or blank;
- ``unparseable``: the date is not a valid yyyy-MM-dd date, or a metric is not a finite number;
- ``negative``: a metric is below 0. Counts are truncated before this check; amounts are checked unrounded.

Rows are not deduplicated. Rows whose reported ratios disagree with their counts are flagged but not rejected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from spendsieve.errors import MissingColumns
from spendsieve.functions.text import (
    is_plain_format,
    finite_or_null,
    trim_to_null,
    parse_date,
    parse_decimal,
    parse_double,
)
from spendsieve.operators.filters import filter_without_pushdown
from spendsieve.schema import (
    COUNT_FIELDS,
    FIELD_TYPES,
    FIELDS,
    HEADER_NAMES,
    METRICS,
    SEGMENT,
)

# A reported ratio drifts when its error relative to the recomputed ratio exceeds the tolerance.
# The floor is the minimum denominator for that relative error.
DRIFT_TOLERANCE = 0.02
DRIFT_FLOOR = 1e-9

# Reported ratios reconciled during a load, mapped to their numerator and denominator.
CHECKED_RATIOS = {
    "ctr": ("clicks", "impressions"),
    "cpa": ("ad_spend", "conversions"),
    "roas": ("revenue", "ad_spend"),
}

# Reject reasons in order of precedence, each with the SQL failure condition for every field it applies to.
_VALIDATION_RULES = {
    "missing": {field: f"{field}_text IS NULL" for field in FIELDS},
    "unparseable": {
        field: f"{field}_value IS NULL" for field in ("event_date", *METRICS)
    },
    "negative": {field: f"{field}_value < 0" for field in METRICS},
}
REJECT_REASONS = tuple(_VALIDATION_RULES)


def select_canonical_columns(
    export: DataFrame, passthrough: Sequence[Column | str] = ()
) -> DataFrame:
    """Select ``passthrough``, then the 14 CSV columns cast to strings and renamed to their canonical field names.

    Other columns are dropped. Raises ``MissingColumns`` unless all 14 header names are present and match exactly.
    """
    if missing := [
        name for name in HEADER_NAMES.values() if name not in export.columns
    ]:
        raise MissingColumns(missing)
    return export.select(
        *passthrough,
        *(expr(f"string(`{name}`) AS {field}") for field, name in HEADER_NAMES.items()),
    )


def _passthrough_columns(raw: DataFrame) -> list[str]:
    return [name for name in raw.columns if name not in FIELDS]


def _typed(metric: str) -> Column:
    if metric in COUNT_FIELDS:
        return expr(f"try_cast({metric}_value AS INT)")
    return parse_decimal(f"{metric}_text", f"{metric}_value", FIELD_TYPES[metric])


def _first_validation_error(sql_template: str) -> Column:
    """Evaluate ``sql_template`` with the ``reason`` and ``field`` of the row's first failed rule; null if all pass."""
    branches = [
        f"WHEN {condition} THEN {sql_template.format(reason=reason, field=field)}"
        for reason, conditions in _VALIDATION_RULES.items()
        for field, condition in conditions.items()
    ]
    return expr(f"CASE {' '.join(branches)} END")


def validate_rows(raw: DataFrame, tolerance: float = DRIFT_TOLERANCE) -> DataFrame:
    """Annotate every raw row with parsed values and validation results. Spark prunes any columns left unused.

    Adds ``<field>_text`` (trimmed), ``<field>_value`` (parsed) and ``<metric>_typed`` (cast to the table's type, null
    on overflow); ``reject_reason``, ``bad_field`` and ``bad_value``; ``overflows``; and ``actual_<ratio>``,
    ``<ratio>_drift`` and ``is_flagged``.
    """
    trimmed_columns = {
        f"{field}_text": trim_to_null(
            field, "false" if field in SEGMENT else "is_plain"
        )
        for field in FIELDS
    }
    parsed_columns = {
        "event_date_value": parse_date("event_date_text", "is_plain"),
        **{
            f"{metric}_value": finite_or_null(
                f"{metric}_number", truncate=metric in COUNT_FIELDS
            )
            for metric in METRICS
        },
    }
    error_columns = {
        "reject_reason": _first_validation_error("'{reason}'"),
        "bad_field": _first_validation_error("'{field}'"),
        "bad_value": _first_validation_error("{field}"),
    }
    ratio_exprs = [
        f"if({denominator}_value = 0, 0D, {numerator}_value / {denominator}_value) AS actual_{name}"
        for name, (numerator, denominator) in CHECKED_RATIOS.items()
    ]
    drift_exprs = [
        f"abs(actual_{name} - {name}_value) > {tolerance}D * greatest(abs(actual_{name}), {DRIFT_FLOOR}D)"
        f" AS {name}_drift"
        for name in CHECKED_RATIOS
    ]
    return (
        raw.withColumn("is_plain", is_plain_format("event_date", METRICS))
        .withColumns(trimmed_columns)
        .withColumns(
            {
                f"{metric}_number": parse_double(f"{metric}_text", "is_plain")
                for metric in METRICS
            }
        )
        .withColumns(parsed_columns)
        .withColumns(
            error_columns | {f"{metric}_typed": _typed(metric) for metric in METRICS}
        )
        .selectExpr(
            "*",
            *ratio_exprs,
            " OR ".join(f"{metric}_typed IS NULL" for metric in METRICS)
            + " AS overflows",
        )
        .selectExpr("*", *drift_exprs)
        .selectExpr(
            "*",
            " OR ".join(f"{name}_drift" for name in CHECKED_RATIOS) + " AS is_flagged",
        )
    )


def typed_field_exprs() -> list[str]:
    """Return expressions selecting the 14 typed fields from validated rows; null on parse failure or overflow."""
    return [
        "event_date_value AS event_date",
        *(f"{dimension}_text AS {dimension}" for dimension in SEGMENT),
        *(f"{metric}_typed AS {metric}" for metric in METRICS),
    ]


def coerce_types(raw: DataFrame) -> DataFrame:
    """Cast all fields to their target types without dropping invalid rows."""
    return validate_rows(raw).selectExpr(
        *_passthrough_columns(raw), *typed_field_exprs()
    )


def drop_invalid_rows(
    raw: DataFrame, last_reason: str = REJECT_REASONS[-1]
) -> DataFrame:
    """Return the raw rows that pass every check up to and including the reject reason ``last_reason``."""
    reasons = ", ".join(
        f"'{reason}'"
        for reason in REJECT_REASONS[: REJECT_REASONS.index(last_reason) + 1]
    )
    return filter_without_pushdown(
        validate_rows(raw), f"(reject_reason IN ({reasons})) IS NOT TRUE"
    ).select(*raw.columns)


def kept_rows(raw: DataFrame, *findings: str) -> DataFrame:
    """Return the valid rows with typed fields, plus any ``validate_rows`` columns named in ``findings``."""
    return filter_without_pushdown(
        validate_rows(raw), "reject_reason IS NULL"
    ).selectExpr(*_passthrough_columns(raw), *typed_field_exprs(), *findings)


def in_range_rows(raw: DataFrame, *findings: str) -> DataFrame:
    """Return the ``kept_rows`` in which no value overflows its type, so no field is null."""
    in_range = filter_without_pushdown(
        validate_rows(raw), "reject_reason IS NULL AND NOT overflows"
    )
    return in_range.selectExpr(
        *_passthrough_columns(raw), *typed_field_exprs(), *findings
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the rejected rows unchanged, with the reject reason and the first invalid field and its value."""
    rejected = filter_without_pushdown(validate_rows(raw), "reject_reason IS NOT NULL")
    return rejected.select(*raw.columns, "reject_reason", "bad_field", "bad_value")


def reconcile_ratios(raw: DataFrame, tolerance: float = DRIFT_TOLERANCE) -> DataFrame:
    """Recompute each valid row's ratios (0 for a zero denominator) and flag reported ratios that drift from them."""
    return filter_without_pushdown(
        validate_rows(raw, tolerance), "reject_reason IS NULL"
    ).select(
        *_passthrough_columns(raw),
        *(f"actual_{name}" for name in CHECKED_RATIOS),
        *(f"{name}_drift" for name in CHECKED_RATIOS),
        "is_flagged",
    )


def violations(raw: DataFrame) -> DataFrame:
    """Return one row for each metric that overflows its column type in an otherwise valid row."""
    stack_args = ", ".join(
        f"'{metric}', if({metric}_typed IS NULL, {metric}_text, NULL)"
        for metric in METRICS
    )
    return (
        filter_without_pushdown(
            validate_rows(raw), "reject_reason IS NULL AND overflows"
        )
        .selectExpr(
            *_passthrough_columns(raw),
            f"stack({len(METRICS)}, {stack_args}) AS (column_name, bad_value)",
        )
        .filter("bad_value IS NOT NULL")
    )


def summary_aggregates() -> list[Column]:
    """Return aggregate expressions that summarize the output of ``validate_rows``.

    They compute the total, valid, rejected (per reason) and flagged row counts, and the date range of the valid rows.
    """
    return [
        expr("count(*) AS rows_seen"),
        expr("count_if(reject_reason IS NULL) AS rows_kept"),
        *(
            expr(f"count_if(reject_reason = '{reason}') AS rows_{reason}")
            for reason in REJECT_REASONS
        ),
        expr("count_if(reject_reason IS NULL AND is_flagged) AS rows_flagged"),
        expr("min(if(reject_reason IS NULL, event_date_value, NULL)) AS first_date"),
        expr("max(if(reject_reason IS NULL, event_date_value, NULL)) AS last_date"),
    ]


def overflow_count() -> Column:
    """Return an aggregate over ``validate_rows`` output that counts valid rows overflowing the fact table's types."""
    return expr("count_if(reject_reason IS NULL AND overflows) AS rows_overflowing")


def summary(raw: DataFrame) -> DataFrame:
    """Return a single row of ``summary_aggregates`` for the whole feed."""
    return validate_rows(raw).agg(*summary_aggregates())
