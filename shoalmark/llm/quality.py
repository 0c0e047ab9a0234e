"""Text quality scoring with ordinal regression.

The cumulative-link model (McCullagh, "Regression models for ordinal data", 1980) assigns each text
a latent score, a weighted sum of its hashed features. The odds of a given grade or higher are
``exp(score - threshold)``. Weights are shared across grades, and thresholds increase with the grade.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, exp, lit

from shoalmark.llm.documents import (
    collect_examples,
    apply_text_udf,
    sample_labelled_texts,
)
from shoalmark.llm.fitting import SPARSE_ROW, SparseRows, minimise, sigmoid
from shoalmark.llm.words import (
    RaggedArray,
    distinct,
    hash_spans,
    hash_ngrams,
    mix64,
    utf8_bytes,
    word_bounds,
)

_NUM_FEATURES = 1 << 16
_MIN_THRESHOLD_GAP = 1e-3

# Character classes for word shape features; any other ASCII byte is class 0.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        (
            next(
                (
                    class_id
                    for class_id, chars in enumerate(_CHAR_CLASSES, 1)
                    if chr(byte) in chars
                ),
                0,
            )
            if byte < 128
            else len(_CHAR_CLASSES) + 1
        )
        for byte in range(256)
    ],
    np.uint64,
)


@dataclass(frozen=True)
class QualityModel:
    """Sorted ``grades``, one threshold per grade after the first, and the shared ``weights``."""

    grades: tuple[float, ...]
    thresholds: tuple[float, ...]
    weights: np.ndarray


def _extract_features(texts: pa.Array) -> SparseRows:
    """Return hashed features for each text, scaled as ``sqrt(count / word_count)``.

    The features are words, word shapes, the number of repeated trigrams, and a once-per-text
    feature whose value decreases with text length.
    """
    text_bytes = utf8_bytes(texts)
    starts, ends = word_bounds(text_bytes)
    words = RaggedArray(
        hash_spans(text_bytes.values, starts.values, ends), starts.offsets
    )
    shapes = np.minimum(ends - starts.values, 12).astype(np.uint64) << 6
    shapes |= (
        _BYTE_TO_CHAR_CLASS[text_bytes.values[starts.values]] << 3
        | _BYTE_TO_CHAR_CLASS[text_bytes.values[ends - 1]]
    )
    trigrams = hash_ngrams(words, 3)
    repeat_counts = trigrams.sizes - distinct(trigrams).sizes
    text_indices = np.arange(len(texts))
    rows = [
        words.owners,
        words.owners,
        np.repeat(text_indices, repeat_counts),
        text_indices,
    ]
    columns = [
        (hashes & _NUM_FEATURES - 1).view(np.int64)
        for hashes in (words.values, mix64(shapes))
    ]
    columns += [np.zeros_like(rows[2]), np.ones_like(text_indices)]
    counts = SparseRows.count(
        np.concatenate(rows), np.concatenate(columns), len(texts), _NUM_FEATURES
    )
    text_lengths = np.repeat(np.maximum(words.sizes, 1), counts.columns.sizes)
    return SparseRows(counts.columns, np.sqrt(counts.amounts / text_lengths))


def _fit(features: SparseRows, ratings: np.ndarray, ridge: float) -> QualityModel:
    grades, ranks = np.unique(ratings, return_inverse=True)
    num_features = _NUM_FEATURES
    num_thresholds = len(grades) - 1
    if num_thresholds < 1:
        return QualityModel(tuple(grades.tolist()), (), np.zeros(num_features))

    # Parameter layout: weights, the first threshold, then gaps between consecutive thresholds.
    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_features]
        cutpoints = np.concatenate(
            [[-np.inf], np.cumsum(params[num_features:]), [np.inf]]
        )
        scores = features.times(weights)
        lower_margin = scores - cutpoints[ranks]
        upper_margin = cutpoints[ranks + 1] - scores
        interval_factor = -np.expm1(-lower_margin - upper_margin)
        loss = np.sum(
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(interval_factor)
        )
        prob_below = sigmoid(-lower_margin)
        prob_above = sigmoid(-upper_margin)
        interval_grad = 1 / interval_factor - 1
        cutpoint_grad = np.bincount(
            ranks, prob_below + interval_grad, num_thresholds + 2
        )
        cutpoint_grad -= np.bincount(
            ranks + 1, prob_above + interval_grad, num_thresholds + 2
        )
        weight_grad = (
            features.transposed_times(prob_above - prob_below, num_features)
            + 2 * ridge * weights
        )
        gap_grad = np.cumsum(cutpoint_grad[num_thresholds:0:-1])[::-1]
        return loss + ridge * weights @ weights, np.concatenate([weight_grad, gap_grad])

    initial_params = np.concatenate(
        [np.zeros(num_features + 1), np.ones(num_thresholds - 1)]
    )
    lower_bounds = np.concatenate(
        [
            np.full(num_features + 1, -np.inf),
            np.full(num_thresholds - 1, _MIN_THRESHOLD_GAP),
        ]
    )
    fitted_params = minimise(objective, initial_params, lower_bounds, tolerance=1e-5)
    thresholds = np.cumsum(fitted_params[num_features:])
    return QualityModel(
        tuple(grades.tolist()), tuple(thresholds.tolist()), fitted_params[:num_features]
    )


def train_quality(
    docs: DataFrame,
    ratings: DataFrame,
    ridge: float = 0.05,
    max_examples: int = 10_000,
    max_grades: int = 32,
) -> QualityModel:
    """Train a quality model on the numeric ``grade`` column of ``ratings`` (higher is better).

    Training samples at most ``max_examples`` ratings, and ``ridge`` is the L2 penalty on the
    weights. Null and NaN grades are ignored. A document with conflicting ratings contributes one
    example per grade. Raises ``ValueError`` if the sample exceeds ``max_grades`` distinct grades.
    """
    ratings = ratings.select("doc_id", col("grade").cast("double"))
    features_col = apply_text_udf(
        lambda texts: _extract_features(texts).to_arrow(), SPARSE_ROW
    )
    examples = sample_labelled_texts(docs, ratings, "grade", max_examples)
    features, grades = collect_examples(examples, features_col)
    if len(np.unique(grades)) > max_grades:
        raise ValueError(
            f"The ratings use more than {max_grades} grades; round them first."
        )
    return _fit(features, grades, ridge)


def _compute_latent_scores(weights: np.ndarray, texts: pa.Array) -> pa.Array:
    features = _extract_features(texts)
    has_words = features.columns.sizes > 1
    return pa.array(np.where(has_words, features.times(weights), -np.inf))


def grade_quality(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Score each document, adding ``expected_grade``, ``tail_probability`` and ``kept`` columns.

    ``tail_probability`` is the probability of ``min_grade`` or higher, and ``kept`` is true when it
    is at least ``min_probability``. Null texts and texts with no words get the lowest grade with
    probability 1. A model trained on a single grade always predicts that grade; one trained on no
    grades returns null scores and keeps every document.

    Long texts are not truncated. Rows are scored independently, so duplicates get the same result
    and empty input gives empty output. Existing columns with the three output names are
    overwritten; all other columns are preserved.
    """
    expected_grade = tail_prob = lit(None).cast("double")
    if model.grades:
        score = apply_text_udf(partial(_compute_latent_scores, model.weights), "double")
        grade_tail_probs = [
            lit(1.0),
            *(1 / (1 + exp(threshold - score)) for threshold in model.thresholds),
        ]
        grade_deltas = np.diff(model.grades, prepend=0).tolist()
        expected_grade = sum(
            prob * delta for prob, delta in zip(grade_tail_probs, grade_deltas)
        )
        passing_probs = (
            prob
            for prob, grade in zip(grade_tail_probs, model.grades)
            if grade >= min_grade
        )
        tail_prob = next(passing_probs, lit(0.0))
    is_kept = coalesce(tail_prob >= min_probability, lit(True))
    return docs.withColumns(
        {
            "expected_grade": expected_grade,
            "tail_probability": tail_prob,
            "kept": is_kept,
        }
    )
