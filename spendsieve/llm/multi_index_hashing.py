"""Approximate cosine nearest neighbours using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Iterative quantization (Gong and Lazebnik, 2011) learns a rotation under which the signs of a vector's components form
a good 64-bit code. Each code is split into four substrings, which are indexed separately. By the pigeonhole principle,
two codes within a Hamming radius must be within a quarter of that radius in some substring, so probing the four indexes
to that distance finds every such code. The candidate vectors are then reranked by exact cosine similarity.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from spendsieve.llm.arrays import lengths_to_offsets, concat_ranges
from spendsieve.llm.vector_search import BLOCK_COMPONENTS, Block, VectorTable

SUBSTRINGS = 4
SUBSTRING_BITS = 16
CODE_BITS = SUBSTRINGS * SUBSTRING_BITS
ROTATION_ITERATIONS = 30
CALIBRATION_QUERIES = 512


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scale each vector by a power of two, which is exact and prevents overflow. Return the vectors and their norms."""
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors, norms = _rescale_vectors(vectors)
    return vectors / norms[:, None]


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt


@dataclass(frozen=True)
class BinaryCoder:
    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, unit_vectors: np.ndarray, seed: int) -> "BinaryCoder":
        """Project onto the principal axes, then alternate between taking signs and fitting the rotation to them."""
        centre = unit_vectors.sum(axis=0) / max(len(unit_vectors), 1)
        centred = unit_vectors - centre
        axes = np.linalg.eigh(centred.T @ centred)[1][:, -CODE_BITS:]
        projected = centred @ axes
        rotation = _nearest_rotation(
            np.random.default_rng(seed).normal(size=(axes.shape[1], CODE_BITS))
        )
        for _ in range(ROTATION_ITERATIONS if len(unit_vectors) > CODE_BITS else 0):
            rotation = _nearest_rotation(projected.T @ np.sign(projected @ rotation))
        return cls(centre, axes @ rotation)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        signs = (_normalize_vectors(vectors) - self.centre) @ self.projection > 0
        return np.packbits(signs, axis=1).view(np.uint64).ravel()

    def radius_for(self, unit_vectors: np.ndarray, k: int, recall: float) -> int:
        """Return the Hamming radius that achieves ``recall`` on the true ``k`` nearest neighbours within a sample.

        The estimate is conservative, since neighbours in the full table are at least as close as those in the sample.
        """
        if len(unit_vectors) <= CODE_BITS + k:
            return CODE_BITS
        cosines = unit_vectors[:CALIBRATION_QUERIES] @ unit_vectors.T
        np.fill_diagonal(cosines, -np.inf)
        codes = self.encode(unit_vectors)
        nearest = np.argpartition(-cosines, k, axis=1)[:, :k]
        distances = np.bitwise_count(codes[nearest] ^ codes[: len(nearest), None])
        return int(np.quantile(distances, recall, method="higher"))


class MultiIndex:
    """One direct-address table per substring, mapping each substring value to the rows whose code has that value."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        buckets = self._cells(codes).ravel()
        self._rows = np.argsort(buckets) // SUBSTRINGS
        self._sizes = np.bincount(buckets, minlength=SUBSTRINGS << SUBSTRING_BITS)
        self._starts, self._is_filled = lengths_to_offsets(self._sizes), self._sizes > 0
        popcount = np.bitwise_count(np.arange(1 << SUBSTRING_BITS))
        self._flips = np.argsort(popcount, kind="stable")
        self._fewer_flips = lengths_to_offsets(np.bincount(popcount))

    @staticmethod
    def _cells(codes: np.ndarray) -> np.ndarray:
        return codes.view(np.uint16).reshape(-1, SUBSTRINGS) + (
            np.arange(SUBSTRINGS) << SUBSTRING_BITS
        )

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Return all rows whose code is within Hamming distance ``radius`` of ``code``, in ascending order."""
        # Table t is probed with fewer than limits[t] bit flips. The limits sum to radius + 1, so no match is missed.
        limits = (
            min(radius, CODE_BITS) + SUBSTRINGS - np.arange(SUBSTRINGS)
        ) // SUBSTRINGS
        (buckets,) = self._cells(np.array([code]))
        probes = np.concatenate(
            [
                bucket ^ self._flips[: self._fewer_flips[limit]]
                for bucket, limit in zip(buckets, limits)
            ]
        )
        hits = probes[self._is_filled[probes]]
        rows = self._rows[concat_ranges(self._starts[hits], self._sizes[hits])]
        in_radius = np.zeros(len(self._codes), bool)
        in_radius[rows] = np.bitwise_count(self._codes[rows] ^ code) <= radius
        return np.flatnonzero(in_radius)


def _search_block(
    stored: Block, asked: Block, coder: BinaryCoder, radius: int, k: int
) -> tuple[np.ndarray, ...]:
    index, (vectors, norms) = MultiIndex(
        coder.encode(stored.vectors)
    ), _rescale_vectors(stored.vectors)
    results = []
    for query_id, code, query, norm in zip(
        asked.ids, coder.encode(asked.vectors), *_rescale_vectors(asked.vectors)
    ):
        for search_radius in range(radius, CODE_BITS + SUBSTRINGS, SUBSTRINGS):
            rows = index.within(code, search_radius)
            rows = rows[stored.ids[rows] != query_id]
            if len(rows) >= k:
                break
        # Avoid a matrix product, which could round identical vectors differently and break their tie.
        cosines = (vectors[rows] * query).sum(axis=1) / (norms[rows] * norm)
        top_k = np.flatnonzero(
            cosines >= (np.partition(cosines, -k)[-k] if len(rows) > k else -np.inf)
        )
        top_k = top_k[np.argsort(-cosines[top_k], kind="stable")[:k]]
        results.append(
            (np.full(len(top_k), query_id), stored.ids[rows[top_k]], cosines[top_k])
        )
    return tuple(map(np.concatenate, zip(*results)))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.97,
    radius: int | None = None,
    sample_rows: int = 8192,
    block_rows: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank`` (1-based), ``vec_id`` and cosine ``score``.

    Both tables need ``vec_id`` and ``embedding``. Every vector is indexed. A sample of at most ``sample_rows`` vectors
    is used only to learn the rotation and, if ``radius`` is not given, to calibrate it for the target ``recall``. The
    radius expands until a query has ``k`` results, or all other vectors if there are fewer.

    A query never matches its own id, and ties go to the smaller id. Zero vectors are excluded; see ``VectorTable`` for
    nulls, mismatched dimensions and duplicate rows. The result is empty if either input is empty.
    """
    if k < 1 or not 0 <= (radius or 0) <= CODE_BITS:
        raise ValueError(f"k must be at least 1, and radius from 0 to {CODE_BITS}")
    nonzero_sql = "exists(embedding, x -> x != 0)"
    table = VectorTable.of(vectors.filter(nonzero_sql))
    raw_sample = table.sample(
        min(sample_rows, 4 * BLOCK_COMPONENTS // table.dimensions), seed
    )
    sample = np.random.default_rng(seed).permutation(
        np.unique(_normalize_vectors(raw_sample.vectors), axis=0)
    )
    # The codes overfit their training vectors, so calibrate the radius on the held-out half.
    coder = BinaryCoder.fit(sample[len(sample) // 2 :], seed)
    search_radius = (
        coder.radius_for(sample[: len(sample) // 2], k, recall)
        if radius is None
        else radius
    )
    search = partial(_search_block, coder=coder, radius=search_radius, k=k)
    return table.top_k(queries.filter(nonzero_sql), search, k, "double", block_rows)
