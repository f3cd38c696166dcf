"""A toxicity classifier: a bidirectional GRU with attention pooling over the words and characters of each window.

Each word is represented by its word embedding concatenated with the sum of its character n-gram embeddings, so that
unseen inflections of an insult are still recognized. Texts are split into overlapping windows and take their maximum
window score, so that a short toxic passage in a long text is not averaged out. Labels are only available per text, so
training alternates between selecting each text's highest-scoring window and fitting that window to the text's label.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from spendsieve.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    take_sequences,
)
from spendsieve.llm.corpus import valid_utf8_text
from spendsieve.llm.recurrent import (
    Weights,
    make_adam_optimizer,
    gradients,
    init_weights,
    logits,
    sigmoid,
)
from spendsieve.llm.tasks import make_arrow_udf
from spendsieve.llm.training import TrainingSample, labelled_sample, with_prediction
from spendsieve.llm.words import (
    TokenizedTexts,
    character_ngrams,
    split_words,
    to_buckets,
    hash_words,
)

WINDOW_WORDS = 96
WINDOW_STRIDE = 72
WINDOWS_PER_PASS = 768
NGRAM_SIZES = range(4, 8)
# Characters stripped from both ends of a word.
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡«»¿‘’“”„…"

BUCKET_BITS = 23
DIMENSIONS = 6
HIDDEN_UNITS = 8
# Only features significantly associated with toxic texts and the most frequent words get an embedding.
MAX_INFORMATIVE_FEATURES = 16384
MIN_LIKELIHOOD_RATIO = 20.0
COMMON_WORDS = 256

PASSES = 4
STEPS_PER_PASS = 40
WINDOWS_PER_STEP = 96
NETWORK_LEARNING_RATE = 0.03
EMBEDDING_LEARNING_RATE = 0.005
EMBEDDINGS = ("word_embeddings", "character_embeddings")


def _buckets(vocabulary: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (hash buckets, word ids) pairs: first for whole words, then for each n-gram size."""
    normalized = pc.utf8_trim(pc.utf8_lower(vocabulary), PUNCTUATION)
    hashed = [
        (hash_words(normalized), np.arange(len(normalized))),
        *character_ngrams(normalized, NGRAM_SIZES),
    ]
    return [(to_buckets(hashes, BUCKET_BITS), word_ids) for hashes, word_ids in hashed]


def _row_sums(row_idx: np.ndarray, values: np.ndarray, num_rows: int) -> np.ndarray:
    return np.stack(
        [np.bincount(row_idx, column, num_rows) for column in values.T], axis=1
    ).astype(np.float32)


def _build_embedding_index(features: np.ndarray) -> np.ndarray:
    """Map each hash bucket to its embedding row. Row 0 is reserved for unknown features and stays zero."""
    index = np.zeros(2**BUCKET_BITS, np.uint16)
    index[features] = np.arange(1, len(features) + 1)
    return index


class _Windows:
    """Sliding windows over a batch of texts. A text's last window is aligned to its end; an empty text has one window."""

    def __init__(self, tokens: TokenizedTexts, embedding_index: np.ndarray):
        (word_buckets, _), *ngrams = _buckets(tokens.vocabulary)
        rows = np.concatenate([embedding_index[buckets] for buckets, _ in ngrams])
        known_idx = np.flatnonzero(rows)
        word_ids = np.concatenate([ids for _, ids in ngrams])[known_idx]
        # Add a padding token with no features to fill short windows.
        self._padding = len(word_buckets)
        self._ids = np.append(tokens.ids, self._padding)
        self._word_rows = np.append(embedding_index[word_buckets], 0)
        self._ngram_rows = rows[known_idx[np.argsort(word_ids, kind="stable")]]
        self._ngram_offsets = lengths_to_offsets(
            np.bincount(word_ids, minlength=len(self._word_rows))
        )

        lengths = np.diff(tokens.offsets)
        last_start = np.maximum(lengths - WINDOW_WORDS, 0)
        window_counts = -(-last_start // WINDOW_STRIDE) + 1
        self.offsets = lengths_to_offsets(window_counts)
        self.texts = lengths_to_parent_indices(window_counts)
        self._starts = tokens.offsets[self.texts] + np.minimum(
            concat_ranges(0, window_counts) * WINDOW_STRIDE, last_start[self.texts]
        )
        self._lengths = np.minimum(lengths, WINDOW_WORDS)[self.texts]

    def _words_in(self, windows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        positions = np.arange(WINDOW_WORDS)[:, None]
        mask = positions < self._lengths[windows]
        return self._ids[np.where(mask, self._starts[windows] + positions, -1)], mask

    def _ngrams_of(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows, offsets = take_sequences(self._ngram_rows, self._ngram_offsets, word_ids)
        return rows, lengths_to_parent_indices(np.diff(offsets))

    def _embed(self, weights: Weights, word_ids: np.ndarray) -> np.ndarray:
        rows, word_idx = self._ngrams_of(word_ids)
        char_embeddings = _row_sums(
            word_idx, weights["character_embeddings"][rows], len(word_ids)
        )
        return np.tanh(
            np.hstack(
                [weights["word_embeddings"][self._word_rows[word_ids]], char_embeddings]
            )
        )

    def evaluate(
        self, weights: Weights, forward: Callable[..., np.ndarray] = logits
    ) -> np.ndarray:
        """Run the forward pass in batches and return one score per window."""
        embeddings = self._embed(weights, np.arange(self._padding + 1))
        scores = np.empty(len(self.texts))
        for start in range(0, len(scores), WINDOWS_PER_PASS):
            batch = slice(start, start + WINDOWS_PER_PASS)
            word_ids, mask = self._words_in(batch)
            scores[batch] = forward(weights, embeddings.take(word_ids, axis=0), mask)
        return scores

    def highest(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's highest-scoring window."""
        return np.lexsort((scores, self.texts))[self.offsets[1:] - 1]

    def gradients(
        self, weights: Weights, windows: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute the loss gradients on ``windows`` with respect to the network weights and both embedding tables."""
        word_ids, mask = self._words_in(windows)
        unique_ids, inverse = np.unique(word_ids, return_inverse=True)
        embeddings = self._embed(weights, unique_ids)
        grads, input_grads = gradients(
            weights, embeddings[inverse.reshape(word_ids.shape)], mask, labels
        )
        word_grads = _row_sums(
            inverse.ravel(), input_grads.reshape(word_ids.size, -1), len(unique_ids)
        ) * (1 - embeddings * embeddings)
        (rows, word_idx), num_embeddings = self._ngrams_of(unique_ids), len(
            weights["word_embeddings"]
        )
        grads["word_embeddings"] = _row_sums(
            self._word_rows[unique_ids], word_grads[:, :DIMENSIONS], num_embeddings
        )
        grads["word_embeddings"][0] = 0
        grads["character_embeddings"] = _row_sums(
            rows, word_grads[word_idx, DIMENSIONS:], num_embeddings
        )
        return grads


def _select_features(
    tokens: TokenizedTexts, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets that get an embedding and a count-based toxicity score from 0 to 1 for each."""
    hashed_features = _buckets(tokens.vocabulary)
    word_ids = np.concatenate([ids for _, ids in hashed_features])
    buckets, feature_ids = np.unique(
        np.concatenate([bucket_ids for bucket_ids, _ in hashed_features]).astype(
            np.int32
        ),
        return_inverse=True,
    )
    features_by_word = feature_ids[np.argsort(word_ids, kind="stable")]
    offsets = lengths_to_offsets(np.bincount(word_ids))
    doc_freq = np.zeros((2, len(buckets)), np.float32)
    for label, (start, stop) in zip(labels, pairwise(tokens.offsets)):
        doc_freq[label][
            take_sequences(
                features_by_word, offsets, np.unique(tokens.ids[start:stop])
            )[0]
        ] += 1

    class_counts = np.bincount(labels, minlength=2).astype(np.float32)[:, None]
    rates = (doc_freq + 0.5) / (class_counts + 1)
    overall_rates = (doc_freq.sum(axis=0) + 1) / (class_counts.sum() + 2)
    g_statistic = 2 * (
        doc_freq * np.log(rates / overall_rates)
        + (class_counts - doc_freq) * np.log((1 - rates) / (1 - overall_rates))
    ).sum(axis=0)
    log_lift = np.log(rates[1] / rates[0])
    informative = np.flatnonzero((g_statistic >= MIN_LIKELIHOOD_RATIO) & (log_lift > 1))
    informative = informative[
        np.argsort(-g_statistic[informative], kind="stable")[:MAX_INFORMATIVE_FEATURES]
    ]
    other_words = np.setdiff1d(feature_ids[: len(tokens.vocabulary)], informative)
    common_words = other_words[
        np.argsort(-overall_rates[other_words], kind="stable")[:COMMON_WORDS]
    ]
    feature_scores = (1 - MIN_LIKELIHOOD_RATIO / (2 * g_statistic[informative])) * (
        1 - 1 / log_lift[informative]
    )
    return buckets[np.concatenate([informative, common_words])], np.concatenate(
        [feature_scores, np.zeros(len(common_words))]
    )


@dataclass(frozen=True)
class ToxicityModel:
    features: np.ndarray
    weights: Weights

    @classmethod
    def fit(cls, sample: TrainingSample, seed: int = 0) -> "ToxicityModel":
        """Train with Adam on class-balanced batches of windows."""
        rng = np.random.default_rng(seed)
        tokens = split_words(sample.texts)
        features, feature_scores = _select_features(tokens, sample.labels)
        weights = init_weights(2 * DIMENSIONS, HIDDEN_UNITS, rng)
        for name in EMBEDDINGS:
            weights[name] = np.zeros((len(features) + 1, DIMENSIONS), np.float32)
            weights[name][1:, :2] = feature_scores[:, None] * [1, 0.2]
        non_toxic, toxic = (np.flatnonzero(sample.labels == label) for label in (0, 1))
        if not len(non_toxic) or not len(toxic):
            weights["output"][:], weights["output_bias"][:] = 0, np.log(
                (len(toxic) + 1) / (len(non_toxic) + 2)
            )
            return cls(features, weights)

        windows = _Windows(tokens, _build_embedding_index(features))
        optimizer_step = make_adam_optimizer(weights)
        # The untrained network cannot rank windows yet, so select the initial ones by count-based feature scores.
        top_windows = windows.highest(
            windows.evaluate(
                weights, lambda _, inputs, __: inputs.sum(axis=0).sum(axis=1)
            )
        )
        for step in range(PASSES * STEPS_PER_PASS):
            if step and step % STEPS_PER_PASS == 0:
                top_windows = windows.highest(windows.evaluate(weights))
            batch_idx = np.concatenate(
                [
                    rng.choice(class_idx, WINDOWS_PER_STEP // 2)
                    for class_idx in (non_toxic, toxic)
                ]
            )
            decay = 1 - step / (PASSES * STEPS_PER_PASS)
            learning_rates = {
                name: decay
                * (
                    EMBEDDING_LEARNING_RATE
                    if name in EMBEDDINGS
                    else NETWORK_LEARNING_RATE
                )
                for name in weights
            }
            optimizer_step(
                windows.gradients(
                    weights, top_windows[batch_idx], sample.labels[batch_idx]
                ),
                learning_rates,
            )
        # Training batches were balanced, so correct the bias for the true class prior.
        weights["output_bias"] += np.log(sample.base_rate / (1 - sample.base_rate))
        return cls(features, weights)

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's toxicity probability, taken as the maximum over its windows."""
        windows = _Windows(split_words(texts), _build_embedding_index(self.features))
        window_logits = windows.evaluate(self.weights)
        return pa.array(
            sigmoid(window_logits[windows.highest(window_logits)]), pa.float64()
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = 3000,
    max_bytes: int = 12 << 20,
    seed: int = 0,
) -> ToxicityModel:
    """Train on a sample of labelled texts limited to ``max_rows`` and ``max_bytes``; see ``labelled_sample``.

    If either class is missing from the sample, the model predicts a constant score, which is below 0.5 if there were
    no toxic examples.
    """
    return ToxicityModel.fit(
        labelled_sample(docs, labels, label_col, max_rows, max_bytes, seed), seed
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (the toxicity probability) and ``predicted`` (1 if ``score >= 0.5``) to the documents.

    Every word is covered by a scored window, regardless of text length. Scores depend only on the text, so duplicate
    rows get the same score and nulls in other columns have no effect. A null text is scored as an empty one, that is,
    as a single window of padding. No shuffle is required, and empty input returns no rows.
    """
    return with_prediction(
        docs,
        make_arrow_udf(docs.sparkSession, model.score, "double")(valid_utf8_text()),
    )
