"""Helpers for building small test corpora. All texts and vectors are synthetic."""

import re
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from spendsieve.llm.corpus import WORD_PATTERN
from spendsieve.runtime import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = (
    "key _key _KEY_ _lookup__key size score predicted shard slot bucket line _lines _places place site count copy "
    "tokens token_ids _encoding _part _row _end _origin _position _covered _result data digest label n_lines rank a.b"
).split()


def generate_text(rng: np.random.Generator, num_words: int) -> str:
    syllables = np.array(
        ["ka", "lo", "mi", "né", "tu", "ra", "so", "vi", "ße", "pa", "do", "el"]
    )
    return " ".join(
        "".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(num_words)
    )


def extract_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame with up to three partitions from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    records = [
        (doc_id, text, "xx", *(source or ["web"]), len(text or ""))
        for doc_id, text, *source in rows
    ]
    return create_local_dataframe(spark, records, DOCUMENT_SCHEMA).coalesce(3)


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows with null, empty, blank and very long texts, a duplicate row, a reused id, and null ids and sources."""
    rng = np.random.default_rng(99)
    duplicate_text = generate_text(rng, 120)
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "a\x00b \U0001f337 c",
        generate_text(rng, 12_000),
    ]
    return [
        *((first_id + index, text, "odd") for index, text in enumerate(texts)),
        *[(first_id + 10, duplicate_text, None)] * 2,
        *((first_id + 11, generate_text(rng, 90), "odd") for _ in range(2)),
        (None, generate_text(rng, 100), "odd"),
        (None, None, None),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = (lit("theirs").alias(name) for name in CLASHING_NAMES)
    return df.select("*", *extra_columns, create_map(lit("k"), lit(1)).alias("tags"))


def assert_preserves_columns(result: Sequence, *overwritten: str) -> None:
    """Assert that the columns added by ``with_clashing_columns`` are unchanged, except those in ``overwritten``."""
    preserved = set(CLASHING_NAMES) - set(overwritten)
    assert result and all(row[name] == "theirs" for row in result for name in preserved)
    assert all(row.tags == {"k": 1} for row in result)


def vectors(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    records = [
        (vec_id, vector.tolist() if isinstance(vector, np.ndarray) else vector)
        for vec_id, vector in rows
    ]
    return create_local_dataframe(
        spark, records, "vec_id long, embedding array<float>"
    ).coalesce(3)
