"""Text quality classifier based on supervised subword embeddings (Joulin et al., "Bag of Tricks", 2017).

Words, word bigrams and character n-grams are hashed into a single embedding table. A document is represented by the
mean of its feature embeddings, and a softmax layer on that mean gives the probability of each label.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendsieve.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    sequence_sums,
)
from spendsieve.llm.tasks import make_arrow_udf
from spendsieve.llm.training import TrainingSample, labelled_sample, with_prediction
from spendsieve.llm.words import character_ngrams, split_words, to_buckets, hash_words

BUCKET_BITS = 19
DIMENSIONS = 8
NGRAM_SIZES = range(3, 6)
# Feature appended to every text, so that the mean is defined even for an empty text.
END_OF_TEXT = 0
# All bigrams of two identical words share one embedding, because repetition is the same signal for any word.
REPEATED_WORD = 1

EPOCHS = 4
# Small samples are trained for extra epochs, so that they converge as well as large ones.
MIN_STEPS = 4000
OUTPUT_LEARNING_RATE = 0.05
# Averaging over thousands of features makes each embedding's gradient that much smaller than the output layer's.
EMBEDDING_LEARNING_RATE = 30.0
MAX_LOGIT_STEP = 4.0


class _Features:
    """Hashed features for a batch of texts. Word and subword features are stored once per distinct word."""

    def __init__(self, texts: pa.Array):
        self.words = split_words(texts)
        hashes = hash_words(self.words.vocabulary)
        parts = [
            (hashes, np.arange(len(hashes))),
            *character_ngrams(self.words.vocabulary, NGRAM_SIZES),
        ]
        self.subwords = to_buckets(
            np.concatenate([part_hashes for part_hashes, _ in parts]), BUCKET_BITS
        )
        self.word_of_subword = np.concatenate([word_ids for _, word_ids in parts])

        pair_counts = np.maximum(np.diff(self.words.offsets) - 1, 0)
        pair_starts = concat_ranges(self.words.offsets[:-1], pair_counts)
        first = self.words.ids.take(pair_starts)
        second = self.words.ids.take(pair_starts + 1)
        pairs = to_buckets(hashes[first] * GOLDEN_GAMMA + hashes[second], BUCKET_BITS)
        self.pairs = np.where(first == second, REPEATED_WORD, pairs)
        self.pair_offsets = lengths_to_offsets(pair_counts)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-bucket ``values`` over all features of each text."""
        word_sums = np.bincount(
            self.word_of_subword, values.take(self.subwords), len(self.words.vocabulary)
        )
        text_sums = sequence_sums(word_sums.take(self.words.ids), self.words.offsets)
        return (
            text_sums
            + sequence_sums(values.take(self.pairs), self.pair_offsets)
            + values[END_OF_TEXT]
        )

    def bag(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct feature buckets and their relative frequencies. Expects a batch of one text."""
        word_counts = np.bincount(self.words.ids, minlength=len(self.words.vocabulary))[
            self.word_of_subword
        ]
        buckets, inverse = np.unique(
            np.concatenate([self.subwords, self.pairs, [END_OF_TEXT]]),
            return_inverse=True,
        )
        counts = np.bincount(
            inverse, np.concatenate([word_counts, np.ones(len(self.pairs) + 1)])
        )
        return buckets.astype(np.int32), (counts / counts.sum()).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class QualityModel:
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(cls, sample: TrainingSample, seed: int = 0) -> "QualityModel":
        """Minimize cross-entropy with SGD, using one text per step and a learning rate that decays linearly to zero."""
        rng = np.random.default_rng(seed)
        embeddings = np.zeros((2**BUCKET_BITS, DIMENSIONS), np.float32)
        output = rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, 2)).astype(np.float32)
        bias = np.zeros(2, np.float32)
        bags = [
            _Features(sample.texts[row : row + 1]).bag()
            for row in range(len(sample.texts))
        ]
        epochs = max(EPOCHS, ceil(MIN_STEPS / len(bags))) if bags else 0
        shuffled_rows = [
            row for _ in range(epochs) for row in rng.permutation(len(bags))
        ]
        for step, row in enumerate(shuffled_rows):
            buckets, freqs = bags[row]
            vectors = embeddings.take(buckets, axis=0)
            mean = freqs @ vectors
            error = _softmax(mean @ output + bias)
            error[sample.labels[row]] -= 1
            error *= 1 - step / len(shuffled_rows)
            # Damp the learning rate; otherwise a text with very few features could cause unbounded logit updates.
            rate = 1 / (
                1 / EMBEDDING_LEARNING_RATE
                + (freqs @ freqs) * np.vdot(output, output) / MAX_LOGIT_STEP
            )
            vectors -= freqs[:, None] @ (rate * output @ error)[None]
            embeddings[buckets] = vectors
            output -= OUTPUT_LEARNING_RATE * np.outer(mean, error)
            bias -= OUTPUT_LEARNING_RATE * error
        return cls(embeddings, output, bias)

    def embed(self, text: str) -> np.ndarray:
        """Return the mean of the text's feature embeddings."""
        buckets, freqs = _Features(pa.array([text], pa.string())).bag()
        return freqs @ self.embeddings[buckets]

    def scorer(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that maps texts to their probability of label 1.

        The output layer is linear, so it is applied to the embeddings before averaging.
        """
        logits = np.ascontiguousarray((self.embeddings @ self.output).T)
        bias = self.bias

        def score(texts: pa.Array) -> pa.Array:
            features = _Features(texts)
            counts = features.sums(np.ones(2**BUCKET_BITS, np.float32))
            mean_logits = np.stack(
                [features.sums(label_logits) / counts for label_logits in logits],
                axis=1,
            )
            return pa.array(_softmax(mean_logits + bias)[:, 1], pa.float64())

        return score


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 2000,
    max_bytes: int = 12 << 20,
    seed: int = 0,
) -> QualityModel:
    """Train on a sample of labelled texts capped at ``max_rows`` and ``max_bytes``; see ``labelled_sample``.

    If there are no usable labels, the model scores every text 0.5.
    """
    return QualityModel.fit(
        labelled_sample(docs, labels, label_col, max_rows, max_bytes, seed), seed
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (the probability of good quality) and ``predicted`` (1 if the score is at least 0.5).

    The score depends only on the full text, so duplicate rows score the same and nulls in other columns have no effect.
    Null text is scored as an empty string. No shuffle is needed, and empty input returns no rows.
    """
    return with_prediction(
        docs, make_arrow_udf(docs.sparkSession, model.scorer(), "double")("text")
    )


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the documents whose ``score_quality`` score is at least ``min_score``, without adding columns."""
    return docs.filter(
        make_arrow_udf(docs.sparkSession, model.scorer(), "double")("text") >= min_score
    )
