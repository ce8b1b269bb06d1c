"""A quality classifier: cumulative-link (proportional odds) regression on hashed text features.

A document's score is a weighted sum of term presence and term density features. All grades share the
weights and differ by ordered thresholds: P(grade k or better) = sigmoid(score - threshold k). The
model is fitted on a bounded sample of labeled documents and applied to the full corpus.
"""

from __future__ import annotations

import operator
import string
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from keyfold.llm.arrays import to_list_array, flatten, to_utf8_bytes
from keyfold.llm.corpus import text_or_empty
from keyfold.session import limit_arrow_batch_size

MAX_TRAINING_DOCS = 10_000
NUM_FEATURES = 1 << 20

# Each text shape ratio sets one binary feature per threshold it exceeds. Terms hash to the remaining feature indices.
_SHAPE_THRESHOLDS = np.array([0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.5, 0.7])
_NUM_SHAPE_FEATURES = 7 * len(_SHAPE_THRESHOLDS)
# The few shape features are always selected, and are regularized like a term with this log ratio between grades.
_SHAPE_CONTRAST = 0.5
# Prefix stemming lets rare words with a common prefix share a learned weight.
_STEM_BYTES = 5
# Feature selection thresholds for term density and term presence, as a G statistic per degree of freedom against the
# grades. The presence threshold is stricter because spurious presence weights would accumulate in long texts.
_DENSITY_EVIDENCE, _PRESENCE_EVIDENCE = 4.0, 32.0
_PRESENCE_VALUE = 0.25
# As in BM25, term frequency saturates towards 1. It reaches 0.5 at a count of _HALF_COUNT + _HALF_SHARE * word count.
_HALF_COUNT, _HALF_SHARE = 0.5, 0.02

_PUNCTUATION = string.punctuation.encode()
_WORDS_ONLY = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
_PUNCTUATION_ONLY = bytes(code if code in _PUNCTUATION else 0x20 for code in range(256))


class _SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row per document and one column per feature."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: ascending ``grades``, a threshold for each grade but the first, and the selected features.

    Each feature present in a text contributes its weight times its value to the score, plus its presence weight.
    """

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    presence_weights: np.ndarray

    def scores(
        self, features: np.ndarray, values: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Score each text, given flattened feature indices and values and the feature count per text."""
        value_weights, presence_weights = np.zeros((2, NUM_FEATURES))
        value_weights[self.features], presence_weights[self.features] = (
            self.weights,
            self.presence_weights,
        )
        text_indices = np.repeat(np.arange(len(sizes)), sizes)
        return np.bincount(
            text_indices,
            value_weights[features] * values + presence_weights[features],
            len(sizes),
        )

    def rating(self, min_grade: float) -> Column:
        """Return a struct column with the ``expected_grade`` of ``text`` and its ``tail_probability``, P(grade >= ``min_grade``)."""

        @F.arrow_udf("expected_grade double, tail_probability double")
        def predict(texts: pa.Array) -> pa.Array:
            tail_probs = _sigmoid(
                self.scores(*_extract_batch_features(texts))[:, None]
                - [-np.inf, *self.thresholds, np.inf]
            )
            columns = [
                -np.diff(tail_probs) @ self.grades,
                tail_probs[:, np.searchsorted(self.grades, min_grade)],
            ]
            return pa.StructArray.from_arrays(
                columns, ["expected_grade", "tail_probability"]
            )

        return predict(text_or_empty())


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_training_docs: int = MAX_TRAINING_DOCS,
    l2: float = 0.005,
) -> QualityModel:
    """Fit a quality model on ``docs`` labeled by ``ratings`` (``doc_id``, numeric ``grade``, higher is better).

    At most ``max_training_docs`` documents, sampled by id hash, are sent to a single training task.
    Class weights are balanced so that rare grades are not neglected, which means that predicted
    probabilities assume a uniform prior over grades. Increase ``l2`` for noisy ratings.

    Ratings with a null id or grade are ignored. Duplicate ids resolve to the minimum grade and the
    maximum text. A null text is treated as empty. With a single grade, the model always predicts that
    grade. With no labeled documents, it predicts an expected grade of NaN and rejects nothing.
    """
    labels_df = (
        ratings.dropna(subset=["doc_id", "grade"])
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
    )
    sample_df = labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_training_docs
    )

    @F.arrow_udf("features array<int>, values array<float>")
    def vectorize(texts: pa.Array) -> pa.Array:
        *arrays, sizes = _extract_batch_features(texts)
        return pa.StructArray.from_arrays(
            [to_list_array(array, sizes) for array in arrays], ["features", "values"]
        )

    training_df = (
        limit_arrow_batch_size(docs)
        .select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sample_df), "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.max("text").alias("text"))
        .select(
            "doc_id", F.col("grade").cast("double"), vectorize("text").alias("vector")
        )
        .select("doc_id", "grade", "vector.*")
    )

    def fit(examples: pa.Table) -> pa.Table:
        return pa.table(
            {
                name: [values]
                for name, values in vars(_fit(examples.sort_by("doc_id"), l2)).items()
            }
        )

    schema = (
        "grades array<double>, thresholds array<double>, features array<long>,"
        " weights array<double>, presence_weights array<double>"
    )
    model_table = training_df.groupBy().applyInArrow(fit, schema).toArrow()
    return (
        QualityModel(
            *(pc.list_flatten(column).to_numpy() for column in model_table.columns)
        )
        if model_table
        else _build_constant_model(np.nan)
    )


def with_quality_scores(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, the ``tail_probability`` of ``min_grade`` or better, and ``selected``.

    A row is selected if that probability is at least ``min_probability``. A null text is scored as
    empty, and texts are never truncated. Rows are scored independently. Existing columns are
    preserved, except that any with the same name as an output column are replaced.
    """
    prediction = model.rating(min_grade)
    columns = {
        name: prediction[name] for name in ("expected_grade", "tail_probability")
    }
    return limit_arrow_batch_size(docs).withColumns(
        {**columns, "selected": prediction["tail_probability"] >= min_probability}
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`with_quality_scores` selects, preserving the input schema."""
    return limit_arrow_batch_size(docs).filter(
        model.rating(min_grade)["tail_probability"] >= min_probability
    )


def _extract_batch_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the batch's flattened feature indices and values, and the feature count per text."""
    vectors = [_extract_text_features(text) for text in to_utf8_bytes(texts)]
    features, sizes = flatten([features for features, _ in vectors], np.int32)
    return features, flatten([values for _, values in vectors], np.float32)[0], sizes


def _extract_text_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return feature indices and values for the text's shape ratios and its hashed words, stems and punctuation runs.

    Term values are based on density, so a single occurrence in a long text has little effect.
    """
    words = text.lower().translate(_WORDS_ONLY).split()
    punctuation_runs = text.translate(_PUNCTUATION_ONLY).split()
    lines = text.splitlines()
    shape_ratios = [
        *(
            (len(text) - len(text.translate(None, char_class.encode())))
            / max(len(text), 1)
            for char_class in (
                string.ascii_uppercase,
                string.punctuation,
                string.digits,
            )
        ),
        len(punctuation_runs) / max(len(words) + len(punctuation_runs), 1),
        sum(map(operator.eq, words, words[1:])) / max(len(words), 1),
        (len(lines) - len(set(lines))) / max(len(lines), 1),
        len(words) / (len(words) + 1000),
    ]
    shape_features = np.flatnonzero(np.array(shape_ratios)[:, None] > _SHAPE_THRESHOLDS)
    stems = [word[:_STEM_BYTES] + b" " for word in words if len(word) >= _STEM_BYTES]
    hashes = np.fromiter(
        map(xxh32_intdigest, words + punctuation_runs + stems), np.int64
    )
    term_features, counts = np.unique(
        _NUM_SHAPE_FEATURES + hashes % (NUM_FEATURES - _NUM_SHAPE_FEATURES),
        return_counts=True,
    )
    density = counts / (counts + _HALF_COUNT + _HALF_SHARE * len(words))
    values = np.concatenate([np.ones(len(shape_features)), density], dtype=np.float32)
    return np.concatenate([shape_features, term_features], dtype=np.int32), values


def _build_constant_model(grade: float) -> QualityModel:
    return QualityModel(
        np.array([grade]), np.empty(0), np.empty(0, np.int64), np.empty(0), np.empty(0)
    )


def _fit(examples: pa.Table, l2: float) -> QualityModel:
    grades, labels = np.unique(examples["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return _build_constant_model(grades[0])
    rows = np.repeat(
        np.arange(len(labels), dtype=np.int32),
        pc.list_value_length(examples["features"]).to_numpy(),
    )
    columns, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("features", "values")
    )
    g_stats = _compute_g_statistic(rows, columns, labels)
    feature_mask = (g_stats > _DENSITY_EVIDENCE) | (
        np.arange(NUM_FEATURES) < _NUM_SHAPE_FEATURES
    )
    features = np.flatnonzero(feature_mask)
    entry_mask = feature_mask[columns]
    matrix = _SparseMatrix(
        rows[entry_mask].astype(np.intp),
        (np.cumsum(feature_mask) - 1)[columns[entry_mask]],
        values[entry_mask],
    )
    # Scaling a column by its log ratio reduces the penalty on the most discriminative terms (Wang and Manning, ACL 2012).
    scale = np.where(
        features < _NUM_SHAPE_FEATURES,
        _SHAPE_CONTRAST,
        _compute_abs_log_ratio(matrix, len(features), labels),
    )
    presence_mask = (g_stats[features] > _PRESENCE_EVIDENCE) & (
        features >= _NUM_SHAPE_FEATURES
    )
    matrix = _add_presence_features(matrix, presence_mask)
    scale = np.concatenate([scale, scale[presence_mask] * _PRESENCE_VALUE])
    matrix = matrix._replace(values=matrix.values * scale[matrix.columns])
    thresholds, weights = _fit_ordinal_regression(matrix, len(scale), labels, l2)
    presence_weights = np.zeros(len(features))
    value_weights, presence_weights[presence_mask] = np.split(
        weights * scale, [len(features)]
    )
    return QualityModel(grades, thresholds, features, value_weights, presence_weights)


def _add_presence_features(
    matrix: _SparseMatrix, column_mask: np.ndarray
) -> _SparseMatrix:
    """Append a binary nonzero indicator for each column selected by ``column_mask``."""
    entry_mask = column_mask[matrix.columns]
    columns = (len(column_mask) + np.cumsum(column_mask) - 1)[
        matrix.columns[entry_mask]
    ]
    indicators = _SparseMatrix(
        matrix.rows[entry_mask], columns, np.ones(len(columns), np.float32)
    )
    return _SparseMatrix(*map(np.concatenate, zip(matrix, indicators)))


def _fit_ordinal_regression(
    matrix: _SparseMatrix, num_features: int, labels: np.ndarray, l2: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit thresholds and ``num_features`` weights to the ordinal ``labels``, using balanced class weights."""
    rows, columns, values = matrix
    num_thresholds = labels.max()
    class_counts = np.bincount(labels)
    sample_weights = (class_counts.mean() / class_counts)[labels]

    def decode_thresholds(params: np.ndarray) -> np.ndarray:
        """Decode thresholds from the lowest threshold and the log gaps, a parameterization that keeps them ordered."""
        return np.cumsum([params[0], *np.exp(params[1:num_thresholds])])

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[num_thresholds:]
        edges = np.array([-np.inf, *decode_thresholds(params), np.inf])
        scores = np.bincount(rows, weights[columns] * values, len(labels))
        p_at_least = _sigmoid(scores - edges[labels])
        p_above = _sigmoid(scores - edges[labels + 1])
        likelihood = np.maximum(p_at_least - p_above, 1e-300)
        lower_grad, upper_grad = (
            sample_weights * prob * (1 - prob) / likelihood
            for prob in (p_at_least, p_above)
        )
        edge_grad = (
            np.bincount(labels, lower_grad, num_thresholds + 2)
            - np.bincount(labels + 1, upper_grad, num_thresholds + 2)
        )[1:-1]
        threshold_param_grad = np.cumsum(edge_grad[::-1])[::-1] * [
            1,
            *np.exp(params[1:num_thresholds]),
        ]
        weight_grad = (
            np.bincount(
                columns,
                (sample_weights * (p_at_least + p_above - 1))[rows] * values,
                num_features,
            )
            + l2 * weights
        )
        return l2 * weights @ weights / 2 - sample_weights @ np.log(
            likelihood
        ), np.concatenate([threshold_param_grad, weight_grad])

    best_params = _minimize(
        compute_loss_and_gradient, np.zeros(num_thresholds + num_features)
    )
    return decode_thresholds(best_params), best_params[num_thresholds:]


def _compute_g_statistic(
    rows: np.ndarray, columns: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return each feature's G statistic against the ``labels``, divided by the degrees of freedom."""
    doc_freq = np.bincount(columns, minlength=NUM_FEATURES)
    class_counts = np.bincount(labels)
    seen_features = np.flatnonzero(doc_freq)
    doc_fraction = doc_freq[seen_features] / len(labels)
    g_stats = np.zeros(NUM_FEATURES)
    for label, class_size in enumerate(class_counts):
        count = np.bincount(columns[(labels == label)[rows]], minlength=NUM_FEATURES)[
            seen_features
        ]
        for observed, expected in (
            (count, class_size * doc_fraction),
            (class_size - count, class_size * (1 - doc_fraction)),
        ):
            g_stats[seen_features] += (
                2 * observed.clip(0) * np.log(observed.clip(1) / expected.clip(1e-9))
            )
    return g_stats / (len(class_counts) - 1)


def _compute_abs_log_ratio(
    matrix: _SparseMatrix, num_features: int, labels: np.ndarray
) -> np.ndarray:
    """Return the absolute log ratio of each column's mean in the top grade to its mean in the other grades."""
    rows, columns, values = matrix
    is_top = labels == labels.max()
    top_mean, rest_mean = (
        np.bincount(columns, values * mask[rows], num_features) / mask.sum()
        for mask in (is_top, ~is_top)
    )
    # Additive smoothing: add three pseudo-documents containing the term, spread evenly over the grades.
    nonzero_mean = (np.bincount(columns, values, num_features) + 1e-9) / np.bincount(
        columns, minlength=num_features
    ).clip(1)
    prior = 3 * nonzero_mean / len(labels)
    return np.abs(np.log((top_mean + prior) / (rest_mean + prior)))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimize(
    loss_fn: Callable, params: np.ndarray, max_steps: int = 200, tolerance: float = 1e-6
) -> np.ndarray:
    """Minimize ``loss_fn`` using L-BFGS with backtracking line search. ``loss_fn`` returns the loss and its gradient."""
    history = deque(maxlen=10)
    loss, gradient = loss_fn(params)
    for _ in range(max_steps):
        direction, alphas = gradient.copy(), []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ direction / (param_delta @ grad_delta))
            direction -= alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            direction *= param_delta @ grad_delta / (grad_delta @ grad_delta)
        for param_delta, grad_delta in history:
            direction += (
                alphas.pop() - grad_delta @ direction / (param_delta @ grad_delta)
            ) * param_delta
        step = -direction / max(1, np.abs(direction).max())
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * (
            gradient @ step
        ) and np.abs(step).max() > 1e-12:
            step /= 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        improvement, params, (loss, gradient) = loss - trial[0], params + step, trial
        if improvement < tolerance * max(1, loss):
            break
    return params
