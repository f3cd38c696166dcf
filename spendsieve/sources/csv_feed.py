"""Read UTF-8 CSV exports with headers as raw feeds.

Files use the same parser as archived lines, and each file's header determines its column mapping. There is no limit
on field length or field count, and quoted fields may contain line breaks.
"""

from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)

from spendsieve.errors import MissingColumns, UnreadableFeedError
from spendsieve.functions.text import split_csv_records
from spendsieve.operators.ranking import number_rows
from spendsieve.operators.uploads import parse_header_layout, extract_raw_fields
from spendsieve.schema import FIELDS, HEADER_NAMES
from spendsieve.sources.csv_records import BLOCK, read_logical_lines
from spendsieve.sources.files import HadoopFileSystem


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return read_logical_lines(spark, paths).withColumn(
        "row_id", monotonically_increasing_id()
    )


def _collect_headers(lines: DataFrame, paths: Sequence[str]) -> list[Row]:
    """Return each file's header layout and ``row_id``. Raise ``MissingColumns`` for a missing or incomplete header."""
    first_lines = (
        lines.filter("block_start = 0")
        .groupBy("source_file")
        .agg(expr("min((row_id, line_text)) AS first"))
    )
    headers = first_lines.select(
        "source_file",
        "first.row_id",
        split_csv_records("first.line_text")[0].alias("header_line"),
    )
    layouts_by_file = {
        unquote(row.source_file): row
        for row in parse_header_layout(headers, ["source_file", "row_id"]).collect()
    }
    layouts = [layouts_by_file.get(path.rpartition("/")[2]) for path in paths]
    for path, layout in zip(paths, layouts):
        if layout is None or layout.missing_columns:
            raise MissingColumns(
                layout.missing_columns.split(",") if layout else HEADER_NAMES.values(),
                path,
            )
    return layouts


def _field_index(field: str, headers: Sequence[Row]) -> Column:
    """Return the field's index in each row's source file, listing only files that differ from the most common index."""
    files_by_index = defaultdict(list)
    for header in headers:
        files_by_index[header[f"{field}_at"]].append(header.source_file)
    default_index, *other_indexes = sorted(
        files_by_index, key=lambda i: -len(files_by_index[i])
    )
    index_expr = lit(default_index)
    for index in other_indexes:
        index_expr = when(
            col("source_file").isin(files_by_index[index]), index
        ).otherwise(index_expr)
    return index_expr


def _parse_feed(lines: DataFrame, headers: Sequence[Row]) -> DataFrame:
    records = lines.select(
        *BLOCK,
        "row_id",
        posexplode(split_csv_records("line_text")).alias("number", "line_text"),
    )
    is_header = f"number = 0 AND row_id IN ({', '.join(f'{header.row_id}L' for header in headers)})"
    data_rows = records.filter(f"line_text != '' AND NOT ({is_header})")
    return extract_raw_fields(
        data_rows.withColumns(
            {f"{field}_at": _field_index(field, headers) for field in FIELDS}
        ),
        BLOCK,
    )


def read_csv_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or a directory of CSV files that each have a header, as a raw feed with the ``BLOCK`` columns.

    Files are read eagerly, so later changes to them do not affect the result. Raises ``MissingColumns`` if a header
    lacks a required column.
    """
    paths = HadoopFileSystem(spark).children(path)
    if not paths:
        raise FileNotFoundError(f"no files in {path}")
    lines = _read_lines(spark, paths)
    return _parse_feed(lines, _collect_headers(lines, paths))


def read_csv_upload(spark: SparkSession, path: str) -> DataFrame:
    """Read one upload as a raw feed, from either a single file or a directory of part files ordered by name.

    Only the first part has a header, and records never span parts.
    """
    fs = HadoopFileSystem(spark)
    part_paths = fs.children(path) if fs.exists(path) else []
    if not part_paths:
        raise UnreadableFeedError(f"nothing is stored at {path}")
    lines = _read_lines(spark, part_paths)
    return _parse_feed(lines, _collect_headers(lines, part_paths[:1]))


def with_line_numbers(raw_df: DataFrame) -> DataFrame:
    """Replace a CSV feed's ``BLOCK`` columns with ``line_no``, a 1-based record number in file order."""
    return number_rows(raw_df, "line_no", BLOCK).select("line_no", *FIELDS)
