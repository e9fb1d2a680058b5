"""Text quality classifier using pooled word vectors, a two-layer MLP and temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staysift.llm.documents import annotate
from staysift.llm.learning import (
    Adam,
    Parameters,
    matrix_to_list_array,
    labelled_sample,
)
from staysift.llm.word_vectors import (
    BUCKETS_PER_SHAPE,
    VOCABULARY_SIZE,
    WordVectors,
    fit_word_vectors,
    split_tokens,
)

HIDDEN_SIZE = 32

# Hold out about one in this many labelled texts for temperature calibration.
CALIBRATION_EVERY = 5

_STEPS, _BATCH = 2_000, 128


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier: word vectors, network weights and a temperature to scale the logits."""

    words: WordVectors
    weights: Parameters
    temperature: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(
            _forward(self.weights, _extract_features(self.words, texts))[1]
            / self.temperature
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 20_000,
    vocabulary_size: int = VOCABULARY_SIZE,
    buckets_per_shape: int = BUCKETS_PER_SHAPE,
    seed: int = 0,
) -> QualityModel:
    """Fit word vectors on all texts, then train the network on a bounded sample of labelled texts.

    ``labels`` must have ``doc_id`` and a binary ``label``; see :func:`labelled_sample` for how
    invalid and duplicate rows are handled. Only the features of up to ``max_training_rows`` texts
    are collected to the driver. If the training split lacks either class, the model predicts the
    sample's smoothed positive rate for every text, or 0.5 if the sample is empty.
    """
    word_vectors = fit_word_vectors(
        docs,
        vocabulary_size=vocabulary_size,
        buckets_per_shape=buckets_per_shape,
        seed=seed,
    )

    def featurize_batch(texts: pa.Array) -> list[pa.Array]:
        return [matrix_to_list_array(_extract_features(word_vectors, texts))]

    sample = labelled_sample(docs, labels, max_training_rows, seed)
    features = annotate(sample, featurize_batch, "inputs array<double>").drop("text")
    table = features.toArrow().sort_by("draw")
    n_features = word_vectors.vectors.shape[1] + 2
    inputs = (
        table["inputs"].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
    )
    targets = table["label"].to_numpy()
    holdout = table["draw"].to_numpy() % CALIBRATION_EVERY == 0

    rng = np.random.default_rng(seed)
    weights = {
        "first": rng.normal(0, n_features**-0.5, (n_features, HIDDEN_SIZE)),
        "first_bias": np.zeros(HIDDEN_SIZE),
        "second": np.zeros(HIDDEN_SIZE),
        "second_bias": np.log([(targets.sum() + 1) / ((1 - targets).sum() + 1)]),
    }
    if len(set(targets[~holdout])) < 2:
        return QualityModel(word_vectors, weights, temperature=1.0)
    _train(weights, inputs[~holdout], targets[~holdout], rng)
    temperature = fit_temperature(
        _forward(weights, inputs[holdout])[1], targets[holdout]
    )
    return QualityModel(word_vectors, weights, temperature)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the predicted probability of label 1, computed from the full text alone.

    Null text is scored as empty text, whose pooled vector is zero. Returns one row per input row.
    """
    return annotate(docs, lambda texts: [model.probabilities(texts)], "score double")


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that minimizes log loss (Guo et al., 2017), or 1 for empty input.

    Targets are smoothed as in Platt scaling; otherwise a perfectly classified sample would drive
    the temperature to zero.
    """
    if not len(targets):
        return 1.0
    n_positive = targets.sum()
    n_negative = (1 - targets).sum()
    smoothed = np.where(
        targets == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )

    def log_loss(temperature: float) -> float:
        return (
            np.logaddexp(0, logits / temperature) - smoothed * logits / temperature
        ).sum()

    return float(min(np.geomspace(0.1, 10, 201), key=log_loss))


def _extract_features(word_vectors: WordVectors, texts: pa.Array) -> np.ndarray:
    """Return mean-pooled vectors plus log length and log type-token ratio, which pooling loses."""
    tokens = split_tokens(texts)
    n_distinct = np.bincount(
        tokens.tally(np.arange(len(texts)))[0], minlength=len(texts)
    )
    log_len = np.log1p(tokens.sizes)
    return np.column_stack(
        [word_vectors.pool(tokens), log_len, np.log1p(n_distinct) - log_len]
    )


def _train(
    weights: Parameters,
    inputs: np.ndarray,
    targets: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Minimize log loss on standardized inputs, then fold the standardization into the weights."""
    mean = inputs.mean(axis=0)
    std = inputs.std(axis=0).clip(min=1e-3)
    standardized = (inputs - mean) / std
    optimizer = Adam(weights, decay=0.3)
    for step in range(_STEPS):
        batch_indices = rng.integers(len(inputs), size=_BATCH)
        hidden, logits = _forward(weights, standardized[batch_indices])
        d_logits = (_sigmoid(logits) - targets[batch_indices]) / _BATCH
        d_hidden = np.outer(d_logits, weights["second"]) * (hidden > 0)
        gradients = {
            "first": standardized[batch_indices].T @ d_hidden,
            "first_bias": d_hidden.sum(axis=0),
            "second": hidden.T @ d_logits,
            "second_bias": d_logits.sum(keepdims=True),
        }
        optimizer.step(gradients, rate=0.005 * (1 - step / _STEPS))
    weights["first"] /= std[:, None]
    weights["first_bias"] -= mean @ weights["first"]


def _forward(weights: Parameters, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(inputs @ weights["first"] + weights["first_bias"], 0)
    return hidden, hidden @ weights["second"] + weights["second_bias"]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
