"""Deterministic, size-limited sampling of labelled texts for classifier training."""

from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, crc32, expr, lit, xxhash64

from spendsieve.llm.corpus import valid_utf8_text
from spendsieve.runtime import materialize, materialize_with_metrics

# Maximum fraction of the sample's byte budget that a single text may use.
MAX_TEXT_SHARE = 1 / 8


class TrainingSample(NamedTuple):
    """Labelled texts, plus the positive class rate before balancing, which the sample itself does not reflect."""

    texts: pa.Array
    labels: np.ndarray
    base_rate: float = 0.5


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    max_bytes: int,
    seed: int,
) -> TrainingSample:
    """Sample up to ``max_rows`` untruncated texts totalling at most ``max_bytes``, with an equal id quota per class.

    Labels other than 0 and 1, null ids and ids with conflicting labels are ignored. Texts are deduplicated per label.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    doc_labels, metrics = materialize_with_metrics(
        matched_labels.groupBy("doc_id").agg(avg("label").alias("label")),
        expr("(count_if(label = 1) + 1) / (count(*) + 2) AS base_rate"),
    )
    hash_order = [xxhash64(lit(seed), "doc_id"), "doc_id"]
    negatives, positives = (
        doc_labels.filter(f"label = {value}").orderBy(*hash_order).limit(max_rows // 2)
        for value in (0, 1)
    )

    texts = docs.select("doc_id", valid_utf8_text().alias("text")).join(
        broadcast(negatives.union(positives)), "doc_id"
    )
    sort_key_expr = f"xxhash64({seed}, text, label) AS lot"
    texts_with_size = texts.selectExpr(
        "text", "int(label)", sort_key_expr, "octet_length(text) AS size"
    )
    examples = materialize(
        texts_with_size.filter(col("size") <= MAX_TEXT_SHARE * max_bytes).distinct()
    )

    candidates = examples.select("lot", "size").orderBy("lot").take(max_rows)
    selected_keys = [
        row.lot
        for row, total in zip(candidates, accumulate(row.size for row in candidates))
        if total <= max_bytes
    ]
    if not selected_keys:
        return TrainingSample(pa.array([], pa.string()), np.zeros(0, np.int32))
    sample = examples.filter(col("lot") <= selected_keys[-1]).toArrow().sort_by("lot")
    return TrainingSample(
        sample["text"].combine_chunks(),
        sample["label"].to_numpy(),
        metrics["base_rate"],
    )


def with_prediction(docs: DataFrame, score: Column) -> DataFrame:
    """Add a ``score`` column and a ``predicted`` column that is 1 if ``score >= 0.5``."""
    return docs.withColumn("score", score).withColumn(
        "predicted", (col("score") >= 0.5).cast("int")
    )
