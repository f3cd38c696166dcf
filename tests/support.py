"""Shared test helpers for building small inputs and comparing results with DuckDB."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendsieve.runtime import create_local_dataframe
from spendsieve.schema import FACT_SCHEMA, FEED_SCHEMA, FIELD_TYPES, FIELDS

TABLES = (
    "ad_performance",
    "ad_feed",
    "feed_uploads",
    "upload_lines",
    "report_requests",
)
CSV_HEADER = "date,platform,campaign_type,industry,country,impressions,clicks,CTR,CPC,ad_spend,conversions,CPA,revenue,ROAS"

# A valid synthetic record with consistent metrics. Helpers override individual fields.
DEFAULT_ROW = dict(
    zip(
        FIELDS,
        "2024-01-01,A,Search,Retail,C1,1000,100,0.1,2,200,10,20,800,4".split(","),
    )
)


def get_dataset_path(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_csv_line(**overrides: object) -> str:
    return ",".join(str(value) for value in (DEFAULT_ROW | overrides).values())


def _typed(field: str, value: object) -> object:
    data_type = FIELD_TYPES[field]
    convert = {"date": date.fromisoformat, "int": int, "string": str}.get(
        data_type, Decimal
    )
    return convert(str(value))


def make_fact_rows(rows: Iterable[dict]) -> list[tuple]:
    loaded_at = datetime(2025, 1, 1, tzinfo=UTC)
    return [
        (
            row_id,
            *(_typed(field, value) for field, value in (DEFAULT_ROW | row).items()),
            loaded_at,
        )
        for row_id, row in enumerate(rows, 1)
    ]


def make_feed_rows(rows: Iterable[dict]) -> list[tuple]:
    return [
        (line_no, *(DEFAULT_ROW | row).values()) for line_no, row in enumerate(rows, 1)
    ]


def make_facts_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_local_dataframe(spark, make_fact_rows(rows), FACT_SCHEMA)


def make_feed_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_local_dataframe(spark, make_feed_rows(rows), FEED_SCHEMA)


def write_parquet(path: Path, rows: Iterable[Sequence], schema: str) -> None:
    struct = StructType.fromDDL(schema)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
        ),
        path,
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as tuples (scalars for a single column), converting decimals to floats."""
    rows = [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in df.select(*columns).collect()
    ]
    return [row[0] for row in rows] if len(columns) == 1 else rows


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class PhysicalPlans(list):
    """A list of DataFrame physical plans, stored as strings."""

    def add(self, df: DataFrame) -> None:
        self.append(df._jdf.queryExecution().executedPlan().toString())

    @property
    def text(self) -> str:
        return "".join(self)


@contextmanager
def recorded_plans() -> Iterator[PhysicalPlans]:
    """Capture the plan of each DataFrame checkpointed in this context, since checkpointing truncates lineage."""
    plans = PhysicalPlans()
    original_checkpoint = ClassicDataFrame.checkpoint

    def record_and_checkpoint(df: DataFrame) -> DataFrame:
        plans.add(df)
        return original_checkpoint(df)

    with patch.object(ClassicDataFrame, "checkpoint", record_and_checkpoint):
        yield plans


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection


def _non_float_key(row: Sequence) -> tuple:
    return tuple("float" if isinstance(value, float) else value for value in row)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match as multisets. Floats use a tolerance; other values, including decimals, must be equal."""
    actual, expected = list(actual), list(expected)
    actual_counts = Counter(map(_non_float_key, actual))
    expected_counts = Counter(map(_non_float_key, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}, missing: {missing[:3]}"

    index_by_key = {key: index for index, key in enumerate(actual_counts)}

    def extract_sorted_floats(rows: list) -> list:
        return sorted(
            (
                index_by_key[_non_float_key(row)],
                *(v for v in row if isinstance(v, float)),
            )
            for row in rows
        )

    for left, right in zip(
        extract_sorted_floats(actual), extract_sorted_floats(expected)
    ):
        assert all(
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in zip(left, right)
        ), (left, right)


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).sql(query)
    assert actual_df.columns == expected.columns
    assert_same_rows(actual_df.collect(), expected.fetchall())
