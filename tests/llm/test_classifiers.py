"""Test that the quality and toxicity classifiers learn injected synthetic noise and insults, and can score any text."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from spendsieve.llm import recurrent
from spendsieve.llm.quality import (
    QualityModel,
    filter_by_quality_score,
    score_quality,
    train_quality_model,
)
from spendsieve.llm.toxicity import (
    WINDOW_WORDS,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from spendsieve.llm.training import TrainingSample, labelled_sample
from spendsieve.runtime import create_local_dataframe
from tests.llm.support import (
    assert_preserves_columns,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import values

LABEL_SCHEMA = "doc_id long, quality int, toxic int"
TRAINING_ROWS = 400
NOISE_TRANSFORMS = [
    lambda word: f"{word.upper()}!!",
    lambda word: f"{word} |",
    lambda word: f"{word} " * 6,
]


def generate_toxic_word(rng: np.random.Generator) -> str:
    return rng.choice(["Blockhead,", f"grumb{generate_text(rng, 1)}"])


@pytest.fixture(scope="module")
def rows():
    """Generate labelled ``(doc_id, text, quality, toxic)`` rows."""
    rng, labelled_rows = np.random.default_rng(3), []
    for doc_id in range(600):
        words, is_low_quality, is_toxic = generate_text(
            rng, rng.integers(5, 200)
        ).split(), *(rng.random(2) < 0.25)
        words = (
            list(map(NOISE_TRANSFORMS[doc_id % 3], words)) if is_low_quality else words
        )
        for _ in range(3 * is_toxic):
            words.insert(rng.integers(len(words)), generate_toxic_word(rng))
        labelled_rows.append(
            (doc_id, " ".join(words), int(not is_low_quality), int(is_toxic))
        )
    return labelled_rows


@pytest.fixture(scope="module")
def docs(spark, rows):
    return with_clashing_columns(
        documents(spark, [row[:2] for row in rows] + edge_case_rows())
    )


@pytest.fixture(scope="module")
def labels(spark, rows):
    edge_cases = [(9000, 1, 0), (9001, 1, 0), (9003, None, None), (None, 1, 1)]
    return create_local_dataframe(
        spark,
        [(doc_id, *targets) for doc_id, _, *targets in rows[:TRAINING_ROWS]]
        + edge_cases,
        LABEL_SCHEMA,
    )


@pytest.fixture(scope="module")
def quality(docs, labels):
    return train_quality_model(docs, labels)


@pytest.fixture(scope="module")
def toxicity(docs, labels):
    return train_toxicity_model(docs, labels)


@pytest.mark.parametrize(
    ("model", "score", "label"),
    [("quality", score_quality, 2), ("toxicity", score_toxicity, 3)],
)
def test_predicts_held_out_labels_and_scores_edge_cases(
    request, spark, docs, rows, model, score, label
):
    fitted_model = request.getfixturevalue(model)
    result = score(docs, fitted_model).collect()
    by_id = {row.doc_id: row for row in result}
    assert (
        np.mean([by_id[row[0]].predicted == row[label] for row in rows[TRAINING_ROWS:]])
        >= 0.98
    )
    assert len(result) == len(rows) + len(edge_case_rows())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )
    assert by_id[9000].score == pytest.approx(by_id[9001].score, abs=1e-6)
    assert_preserves_columns(result, "score", "predicted")
    assert score(documents(spark, []), fitted_model).collect() == []


def test_quality_filter_keeps_positive_predictions(docs, quality):
    expected_ids = values(
        score_quality(docs, quality).filter("predicted = 1"), "doc_id"
    )
    filtered_df = filter_by_quality_score(docs, quality)
    assert filtered_df.columns == docs.columns and Counter(
        values(filtered_df, "doc_id")
    ) == Counter(expected_ids)


def test_quality_score_matches_softmax_of_projected_mean_embedding(quality, rows):
    texts = ["", *(row[1] for row in rows[:20])]
    exp_logits = np.exp(
        [quality.embed(text) @ quality.output + quality.bias for text in texts]
    )
    np.testing.assert_allclose(
        quality.scorer()(pa.array(texts)),
        exp_logits[:, 1] / exp_logits.sum(axis=1),
        atol=1e-4,
    )


def test_detects_noise_after_long_clean_prefix(quality):
    rng = np.random.default_rng(4)
    prefix = generate_text(rng, 2000)
    noise = " ".join(map(NOISE_TRANSFORMS[0], generate_text(rng, 8000).split()))
    clean_score, noisy_score = quality.scorer()(
        pa.array([prefix, f"{prefix} {noise}"])
    ).to_pylist()
    assert clean_score > 0.5 > noisy_score


def test_detects_toxic_span_at_any_position_in_long_text(toxicity):
    words = generate_text(np.random.default_rng(5), 3001).split()
    toxic_span = ["GRUMBZZZ", "blockhead!", "grumbxo"]
    texts = [
        " ".join(words[:pos] + toxic_span + words[pos:])
        for pos in (0, WINDOW_WORDS - 1, 1500, len(words))
    ]
    clean_score, *toxic_scores = toxicity.score(
        pa.array([" ".join(words), *texts])
    ).to_pylist()
    assert clean_score < 0.5 < min(toxic_scores)


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(6)
    weights = {
        name: rng.normal(size=value.shape)
        for name, value in recurrent.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    labels = np.array([0, 1, 1, 0])
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]

    def compute_loss() -> float:
        logits = recurrent.logits(weights, inputs, mask)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    weight_grads, input_grads = recurrent.gradients(weights, inputs, mask, labels)
    for array, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(array.shape):
            base_loss = compute_loss()
            array[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_sample_respects_limits_and_skips_invalid_or_conflicting_labels(
    spark, docs, labels, rows
):
    row_limited, byte_limited = (
        labelled_sample(docs, labels, "toxic", *limits, seed=0)
        for limits in [(20, 10**6), (10**6, 9000)]
    )
    assert np.bincount(row_limited.labels).tolist() == [10, 10]
    assert 7000 < sum(len(text.as_py().encode()) for text in byte_limited.texts) <= 9000
    noisy_labels = create_local_dataframe(
        spark,
        [(1, 0, 0), (1, 1, 0), (2, 7, 0), (3, 1, 0), (3, 1, 0), (-5, 0, 0)],
        LABEL_SCHEMA,
    )
    assert labelled_sample(
        docs, noisy_labels, "quality", 100, 10**6, 0
    ).texts.to_pylist() == [rows[3][1]]


def test_models_trained_without_labels_reject_nothing(spark, docs):
    empty_labels = create_local_dataframe(spark, [], LABEL_SCHEMA)
    texts = pa.array(["any text", ""])
    assert train_quality_model(docs, empty_labels).scorer()(texts).to_pylist() == [
        0.5,
        0.5,
    ]
    assert (
        max(
            train_toxicity_model(documents(spark, []), empty_labels)
            .score(texts)
            .to_pylist()
        )
        < 0.5
    )


@pytest.mark.parametrize(
    ("texts", "marks"), [(["", " "], [0, 1]), (["only one kind"], [1])]
)
def test_degenerate_samples_give_finite_scores(texts, marks):
    sample = TrainingSample(pa.array(texts), np.array(marks))
    test_texts = pa.array(["some text", ""])
    for scores in (
        QualityModel.fit(sample).scorer()(test_texts),
        ToxicityModel.fit(sample).score(test_texts),
    ):
        assert all(0 <= score <= 1 for score in scores.to_pylist())
