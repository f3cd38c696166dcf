"""Readers for the Parquet tables in a dataset directory. Explicit schemas avoid a schema inference job per read."""

from pyspark.sql import DataFrame, SparkSession

from spendsieve.schema import (
    FACT_SCHEMA,
    FEED_SCHEMA,
    REQUEST_SCHEMA,
    UPLOAD_LINE_SCHEMA,
    UPLOAD_SCHEMA,
)


def _read(
    spark: SparkSession, data_dir: str, table_name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table_name}.parquet")


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed ad performance facts by day and segment."""
    return _read(spark, data_dir, "ad_performance", FACT_SCHEMA)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw export, which is split into fields but not cleaned."""
    return _read(spark, data_dir, "ad_feed", FEED_SCHEMA)


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read upload notifications, each with its file's header line. May contain duplicates."""
    return _read(spark, data_dir, "feed_uploads", UPLOAD_SCHEMA)


def read_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed lines of the uploaded files, excluding headers."""
    return _read(spark, data_dir, "upload_lines", UPLOAD_LINE_SCHEMA)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw report requests. May contain duplicates."""
    return _read(spark, data_dir, "report_requests", REQUEST_SCHEMA)
