"""Corpus table readers, and the word and row key definitions shared by all operators."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    to_json,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``quality`` and ``toxic`` labels (0 or 1) by ``doc_id``. Only some documents are labelled."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty())


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def temp_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that is not a substring of any column name in ``df``."""
    name = f"_{name}"
    while any(name in column.lower() for column in df.columns):
        name += "_"
    return name


class RowKey(NamedTuple):
    """A numeric join key for a row, so results can be computed without the text and joined back."""

    column: Column
    is_unique: bool


def choose_row_key(docs: DataFrame) -> RowKey:
    """Use ``doc_id`` if it is unique and non-null, otherwise a full-row hash, which only duplicate rows share."""
    row_count, distinct_id_count = docs.agg(
        count("*"), count_distinct("doc_id")
    ).first()
    if row_count == distinct_id_count:
        return RowKey(col("doc_id").cast("long"), True)
    return RowKey(xxhash64(to_json(struct("*"))), False)
