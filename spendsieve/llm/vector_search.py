"""Distributed top-k vector search for when neither the queries nor the vectors fit on one machine.

Vectors are partitioned into blocks and queries into batches, both of bounded size. Each task indexes one block and
searches it with one batch of queries. The per-block top results are then merged for each query. Nothing is broadcast.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, desc, lit, row_number, xxhash64

from spendsieve.llm.arrays import flatten_lists
from spendsieve.llm.tasks import map_buckets
from spendsieve.runtime import materialize

# Approximate number of vector components per block or batch, e.g. 16,384 vectors of 64 dimensions.
BLOCK_COMPONENTS = 1 << 20


class Block(NamedTuple):
    """A float64 matrix with one vector per row, sorted by ascending id."""

    ids: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dimensions: int) -> "Block":
        sorted_table = table.sort_by("vec_id")
        components = (
            flatten_lists(sorted_table["embedding"])[0].to_numpy().astype(np.float64)
        )
        return cls(
            sorted_table["vec_id"].to_numpy(),
            components.reshape(len(sorted_table), dimensions),
        )


# Takes (vectors, queries) and returns (query ids, matched vector ids, scores).
Search = Callable[[Block, Block], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('infinity'))"
    )
    vectors = df.selectExpr("bigint(vec_id)", "embedding")
    return vectors.filter(
        f"vec_id IS NOT NULL AND array_size(embedding) > 0 AND {is_finite}"
    )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    return df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


@dataclass(frozen=True)
class VectorTable:
    """The searchable rows of a DataFrame with ``vec_id`` and ``embedding`` columns.

    Rows must have a non-null id and a finite vector of the table's most common dimension. They are deduplicated by id,
    keeping the lexicographically smallest vector. All other columns are ignored.
    """

    rows: DataFrame
    count: int
    dimensions: int

    @classmethod
    def of(cls, df: DataFrame) -> "VectorTable":
        vectors = materialize(_deduplicate_by_id(_filter_valid_vectors(df)))
        length_counts = vectors.groupBy(array_size("embedding").alias("length")).count()
        dimensions, count = length_counts.orderBy(desc("count"), "length").first() or (
            1,
            0,
        )
        return cls(
            vectors.filter(array_size("embedding") == dimensions), count, dimensions
        )

    def sample(self, max_rows: int, seed: int) -> Block:
        sampled = self.rows.orderBy(xxhash64(lit(seed), "vec_id"), "vec_id").limit(
            max_rows
        )
        return Block.of(sampled.toArrow(), self.dimensions)

    def top_k(
        self,
        queries: DataFrame,
        search: Search,
        k: int,
        score_type: str,
        block_rows: int | None,
    ) -> DataFrame:
        """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Ties are broken by ascending ``vec_id``.
        """
        dimensions = self.dimensions
        valid_queries = materialize(
            _deduplicate_by_id(_filter_valid_vectors(queries)).filter(
                array_size("embedding") == dimensions
            )
        )
        block_rows = block_rows or ceil(BLOCK_COMPONENTS / dimensions)
        num_blocks, num_batches = (
            max(ceil(count / block_rows), 1)
            for count in (self.count, valid_queries.count())
        )

        def assign_buckets(
            df: DataFrame, is_query: bool, block_expr: str, batch_expr: str
        ) -> DataFrame:
            assigned = df.selectExpr(
                "*", f"{block_expr} AS block", f"{batch_expr} AS batch"
            )
            return assigned.selectExpr(
                *df.columns,
                f"{is_query} AS is_query",
                f"block * {num_batches} + batch AS bucket",
            )

        def search_bucket(table: pa.Table) -> pa.Table:
            is_query = table["is_query"].to_numpy()
            results = [[], [], []]
            if is_query.any() and not is_query.all():
                results = search(
                    *(
                        Block.of(table.filter(mask), dimensions)
                        for mask in (~is_query, is_query)
                    )
                )
            column_types = {
                "query_id": "int64",
                "vec_id": "int64",
                "score": "int64" if score_type == "long" else score_type,
            }
            return pa.table(list(results), schema=pa.schema(column_types))

        bucketed_vectors = assign_buckets(
            self.rows,
            False,
            f"pmod(xxhash64(vec_id), {num_blocks})",
            f"explode(sequence(0, {num_batches - 1}))",
        )
        bucketed_queries = assign_buckets(
            valid_queries,
            True,
            f"explode(sequence(0, {num_blocks - 1}))",
            f"pmod(xxhash64(vec_id), {num_batches})",
        )
        schema = f"query_id long, vec_id long, score {score_type}"
        matches = map_buckets(
            bucketed_vectors.union(bucketed_queries),
            num_blocks * num_batches,
            search_bucket,
            schema,
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= k
        )
