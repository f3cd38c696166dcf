"""Analyse an upload archive: a table of upload notifications with each file's header, and a table of the files' lines.

Lines are parsed in their existing partitions. Only each header's column positions are distributed, so a very large
file does not become a hot key.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, when

from spendsieve.errors import MissingColumns, ValueOverflow
from spendsieve.functions.money import money_sum
from spendsieve.functions.text import BYTE_ORDER_MARK, parse_csv_fields
from spendsieve.operators.cleaning import (
    validate_rows,
    kept_rows,
    overflow_count,
    summary_aggregates,
)
from spendsieve.operators.filters import filter_without_pushdown
from spendsieve.operators.lookups import join_lookup
from spendsieve.operators.ranking import with_running_totals
from spendsieve.runtime import materialize_with_metrics
from spendsieve.schema import FIELDS, HEADER_NAMES

# Only uploads whose object key has this prefix and suffix are feeds. Matching is case-sensitive.
FEED_PREFIX = "raw/"
FEED_SUFFIX = ".csv"

# Uploads are applied in this order.
ARRIVAL_ORDER = ("uploaded_at", "upload_id")

LOADED = "loaded"
IGNORED = "ignored"


def is_feed() -> Column:
    """Check whether an upload's object key identifies it as a feed."""
    return expr(
        f"startswith(object_key, '{FEED_PREFIX}') AND endswith(object_key, '{FEED_SUFFIX}')"
    )


def parse_header_layout(
    headers: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Parse ``header_line`` into each field's zero-based position, ``<field>_at``, and ``missing_columns``.

    ``passthrough_columns`` are retained. Names are matched exactly; a duplicate name resolves to its last occurrence.
    """
    position_exprs = [
        f"int(size(names) - nullif(array_position(reverse(names), '{name}'), 0)) AS {field}_at"
        for field, name in HEADER_NAMES.items()
    ]
    missing_names_sql = ", ".join(
        f"if({field}_at IS NULL, '{name}', NULL)"
        for field, name in HEADER_NAMES.items()
    )
    return (
        headers.selectExpr(
            "*",
            f"regexp_replace(coalesce(header_line, ''), '^{BYTE_ORDER_MARK}', '') AS header",
        )
        .withColumn("names", parse_csv_fields("header"))
        .selectExpr(*passthrough_columns, *position_exprs)
        .selectExpr(
            "*", f"nullif(concat_ws(',', {missing_names_sql}), '') AS missing_columns"
        )
    )


def extract_raw_fields(
    records: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Extract the 14 raw fields from ``line_text`` at their ``<field>_at`` positions.

    ``passthrough_columns`` are retained. A field is null if it is empty or past the end of the line.
    """
    field_exprs = (
        f"nullif(get(fields, {field}_at), '') AS {field}" for field in FIELDS
    )
    return records.withColumn("fields", parse_csv_fields("line_text")).selectExpr(
        *passthrough_columns, *field_exprs
    )


def with_header_layout(uploads: DataFrame) -> DataFrame:
    """Deduplicate uploads and parse each file's header with ``parse_header_layout``."""
    return parse_header_layout(uploads.distinct(), ["object_key", *ARRIVAL_ORDER])


def _filter_valid_header_feeds(uploads: DataFrame) -> DataFrame:
    return filter_without_pushdown(
        with_header_layout(uploads.filter(is_feed())), "missing_columns IS NULL"
    )


def _parse_with_layouts(layouts: DataFrame, lines: DataFrame) -> DataFrame:
    positions = layouts.select("upload_id", *(f"{field}_at" for field in FIELDS))
    return extract_raw_fields(
        join_lookup(lines.filter("line_text != ''"), positions, ["upload_id"]),
        ["upload_id", "line_no"],
    )


def parse_lines(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse all feed uploads into raw rows. A field is null if it is empty or missing from the line or the header."""
    return _parse_with_layouts(with_header_layout(uploads.filter(is_feed())), lines)


def find_invalid_headers(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Find feed uploads whose header lacks required columns, with the missing names and the rejected line count."""
    invalid_uploads = filter_without_pushdown(
        with_header_layout(uploads.filter(is_feed())), "missing_columns IS NOT NULL"
    )
    line_counts = lines.groupBy("upload_id").agg(expr("count(*) AS lines_held_back"))
    header_errors = invalid_uploads.select("upload_id", "object_key", "missing_columns")
    return header_errors.join(line_counts, "upload_id", "left").fillna(
        {"lines_held_back": 0}
    )


def ledger(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each upload's load status and the id of the upload that the fact table holds afterwards."""
    validation_stats = (
        validate_rows(_parse_with_layouts(_filter_valid_header_feeds(uploads), lines))
        .groupBy("upload_id")
        .agg(*summary_aggregates(), overflow_count())
    )
    status = (
        when(~is_feed(), IGNORED)
        .when(expr("missing_columns IS NOT NULL"), MissingColumns.status)
        .when(expr("rows_overflowing > 0"), ValueOverflow.status)
        .otherwise(LOADED)
    )
    was_read = f"status IN ('{ValueOverflow.status}', '{LOADED}')"
    upload_statuses = (
        with_header_layout(uploads)
        .join(validation_stats, "upload_id", "left")
        .withColumn("status", status)
        .selectExpr(
            *ARRIVAL_ORDER,
            "status",
            f"if(status = '{MissingColumns.status}', missing_columns, NULL) AS missing_columns",
            *(
                f"if({was_read}, coalesce({column}, 0), NULL) AS {column}"
                for column in ("rows_seen", "rows_kept")
            ),
            "first_date",
            "last_date",
            f"int(status = '{LOADED}') AS loads",
        )
    )
    numbered = with_running_totals(upload_statuses, ARRIVAL_ORDER, {"load_no": "loads"})
    loaded_uploads = numbered.filter("loads = 1").selectExpr(
        "load_no", "upload_id AS live_upload_id"
    )
    return numbered.join(loaded_uploads, "load_no", "left").select(
        "upload_id",
        "status",
        "missing_columns",
        "rows_seen",
        "rows_kept",
        "first_date",
        "last_date",
        "live_upload_id",
    )


def upload_totals(
    uploads: DataFrame, lines: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count and sum valid rows per upload and key, and flag groups with values that overflow the fact table schema."""
    return (
        kept_rows(parse_lines(uploads, lines), "overflows")
        .groupBy("upload_id", *keys)
        .agg(
            expr("count(*) AS total_rows"),
            money_sum("ad_spend").alias("total_spend"),
            money_sum("revenue").alias("total_revenue"),
            expr("sum(conversions) AS total_conversions"),
            expr("bool_or(overflows) AS overflows"),
        )
    )


@dataclass(frozen=True)
class ValidatedUploadBatch:
    """A batch of consecutive uploads: the accepted ids, the batch's ``upload_totals`` and the last upload processed."""

    accepted: list[int]
    totals: DataFrame
    last: Row


def validate_upload_batches(
    uploads: DataFrame,
    lines: DataFrame,
    keys: Sequence[str],
    at_once: int,
    newest_first: bool = False,
) -> Iterator[ValidatedUploadBatch]:
    """Validate feeds that have a complete header in batches of ``at_once``. Lines are read lazily, per batch."""
    candidates = _filter_valid_header_feeds(uploads).orderBy(
        *ARRIVAL_ORDER, ascending=not newest_first
    )
    upload_keys = candidates.selectExpr(
        "unix_micros(uploaded_at) AS uploaded_micros", "upload_id"
    )
    for batch in batched(upload_keys.toLocalIterator(), at_once):
        ids = [upload.upload_id for upload in batch]
        in_batch = col("upload_id").isin(ids)
        totals, metrics = materialize_with_metrics(
            upload_totals(uploads.filter(in_batch), lines.filter(in_batch), keys),
            expr("collect_set(if(overflows, upload_id, NULL)) AS refused"),
        )
        yield ValidatedUploadBatch(
            [upload_id for upload_id in ids if upload_id not in metrics["refused"]],
            totals,
            batch[-1],
        )
