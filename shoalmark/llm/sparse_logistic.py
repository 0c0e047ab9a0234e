"""Non-negative logistic regression for vocabularies too large for a single machine.

An L1 penalty makes most weights zero at the optimum. Training data is stored by term, and the solver
fits a small active set of terms. After each fit, a single scan checks the gradient of the remaining
terms and adds the best candidates to the active set. Training stops only when no remaining term
would improve the objective, so the result is optimal over all terms.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, make_valid_utf8, xxhash64

from shoalmark.cluster.scratch import stage
from shoalmark.llm.fitting import SPARSE_ROW, SparseRows, minimise, sigmoid
from shoalmark.llm.words import RaggedArray, chunk_by_size, utf8_bytes

RIDGE = 0.05

# The bias is penalised only enough to keep it finite when a class is missing.
BIAS_RIDGE = RIDGE / 100

_SLICES = 256
_PORTION_BYTES = 1 << 20
_TERMS_PER_PASS = 4096
_LEAST_GAIN = 1e-3
_ENTRIES = "slice int, term array<int>, example array<int>, amount array<float>"
_COLUMNS = f"term int, uses struct<{SPARSE_ROW}>"


def _slice_by_term(features: SparseRows, example_ids: np.ndarray) -> pa.RecordBatch:
    """Partition feature entries into slices by term ID, returning one row per non-empty slice."""
    terms = features.columns
    feature_values = features.amounts.astype(np.float32)
    slices = (terms.values % _SLICES).astype(np.int16)
    order = np.argsort(slices, kind="stable")
    sizes = np.bincount(slices, minlength=_SLICES)
    entries = {
        "term": terms.values,
        "example": example_ids[terms.owners],
        "amount": feature_values,
    }
    columns = [
        RaggedArray.of_sizes(values[order], sizes).to_arrow()
        for values in entries.values()
    ]
    slice_ids = np.arange(_SLICES, dtype=np.int32)
    return pa.record_batch([slice_ids, *columns], ["slice", *entries]).filter(sizes > 0)


def _group_by_term(
    labels: np.ndarray, l1_penalty: float, entries: pa.Table
) -> pa.Table:
    """Build a posting list (``uses``) per term in a slice, pruning terms whose weight must be zero.

    Residuals are at most 1 in magnitude, so a term's gain per unit of weight is bounded by its sum
    over positive examples. That sum must exceed the L1 penalty.
    """
    terms, example_ids, values = (
        RaggedArray.from_arrow(column).values for column in entries.columns[1:]
    )
    order = np.argsort(terms.astype(np.int64) * len(labels) + example_ids)
    unique_terms, sizes = np.unique(terms, return_counts=True)
    uses = SparseRows(RaggedArray.of_sizes(example_ids[order], sizes), values[order])
    return pa.table({"term": unique_terms, "uses": uses.to_arrow()}).filter(
        uses.times(labels) > l1_penalty
    )


@dataclass(frozen=True)
class TrainingExamples:
    """A bounded sample's ``labels``, staged posting lists (``by_term``) and L1 penalty (``price``)."""

    labels: np.ndarray
    by_term: DataFrame
    price: float

    @classmethod
    def store(
        cls,
        labelled: DataFrame,
        extract_features: Callable[[pa.Array], SparseRows],
        l1_penalty: float,
    ) -> TrainingExamples:
        """Stage features by term. Expects distinct rows of ``text`` and ``label`` (0 or 1)."""
        sort_key = xxhash64("text", "label").alias("order")
        label_table = labelled.select(sort_key, "label").toArrow().sort_by("order")
        sorted_keys, labels = (column.to_numpy() for column in label_table.columns)

        def slice_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                example_ids = np.searchsorted(
                    sorted_keys, batch["order"].to_numpy()
                ).astype(np.int32)
                for chunk in chunk_by_size(
                    utf8_bytes(batch["text"]).sizes, _PORTION_BYTES
                ):
                    yield _slice_by_term(
                        extract_features(batch["text"][chunk]), example_ids[chunk]
                    )

        texts = labelled.select(sort_key, make_valid_utf8("text").alias("text"))
        slices = texts.mapInArrow(slice_batches, _ENTRIES).groupBy("slice")
        by_term = slices.applyInArrow(
            lambda entries: _group_by_term(labels, l1_penalty, entries), _COLUMNS
        )
        return cls(labels, stage(by_term), l1_penalty)

    def promising(self, errors: np.ndarray, extra_penalties: SparseRows) -> pa.Table:
        """Return the top terms whose gain exceeds their penalty; empty only if none qualify."""
        l1_penalty = self.price
        penalised_terms = extra_penalties.columns.values

        def score_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                terms = batch["term"].to_numpy()
                uses = SparseRows.from_arrow(batch["uses"])
                gains = -uses.times(errors) - l1_penalty
                _, term_idx, penalty_idx = np.intersect1d(
                    terms, penalised_terms, True, return_indices=True
                )
                gains[term_idx] -= extra_penalties.amounts[penalty_idx]
                scores = gains / np.sqrt(
                    RaggedArray(uses.amounts**2, uses.columns.offsets).sums()
                )
                yield batch.append_column("promise", pa.array(scores)).filter(
                    gains > _LEAST_GAIN
                )

        candidates = self.by_term.mapInArrow(
            score_candidates, f"{_COLUMNS}, promise double"
        )
        return (
            candidates.orderBy(desc("promise"), "term").limit(_TERMS_PER_PASS).toArrow()
        )


def _fit(
    uses: SparseRows,
    examples: TrainingExamples,
    feature_deltas: SparseRows,
    penalties: np.ndarray,
    start: np.ndarray,
) -> np.ndarray:
    """Fit the active terms and return their weights followed by the bias."""
    num_terms = len(start) - 1
    labels = examples.labels
    l1_penalty = examples.price
    ridge = np.append(np.full(num_terms, RIDGE), BIAS_RIDGE)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = uses.transposed_times(params[:-1], len(labels)) + params[-1]
        errors = sigmoid(logits) - labels
        logit_deltas = feature_deltas.times(params)
        loss = (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + l1_penalty * params[:-1].sum()
        )
        loss += penalties * logit_deltas @ logit_deltas + ridge @ params**2
        penalty_grad = feature_deltas.transposed_times(
            2 * penalties * logit_deltas, num_terms
        )
        weight_grad = uses.times(errors) + l1_penalty + penalty_grad
        return loss, np.append(weight_grad, errors.sum()) + 2 * ridge * params

    return minimise(
        objective, start, np.append(np.zeros(num_terms), -np.inf), tolerance=1e-9
    )


def fit_sparse_logistic(
    examples: TrainingExamples, feature_deltas: SparseRows, penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit the model and return the sorted terms with non-zero weight, their weights and the bias.

    The objective is the log loss plus an L1 and a small L2 penalty on the weights. Each row of
    ``feature_deltas`` also adds its penalty times the squared change it would cause in the logit.
    """
    labels = examples.labels
    active_set = examples.by_term.limit(0).toArrow()
    terms, params = np.zeros(0, np.int32), np.zeros(1)
    while True:
        uses = SparseRows.from_arrow(active_set["uses"])
        active_deltas = feature_deltas.restricted(terms)
        params = _fit(uses, examples, active_deltas, penalties, params)
        weights, bias = params[:-1], float(params[-1])
        errors = sigmoid(uses.transposed_times(weights, len(labels)) + bias) - labels
        # Give active terms an infinite penalty so they are not selected again.
        delta_grad = np.repeat(
            2 * penalties * active_deltas.times(weights), feature_deltas.columns.sizes
        )
        penalty_values = np.append(
            delta_grad * feature_deltas.amounts, np.full(len(terms), np.inf)
        )
        extra_penalties = SparseRows.add_up(
            0, np.append(feature_deltas.columns.values, terms), penalty_values, 1
        )
        candidates = examples.promising(errors, extra_penalties).drop_columns("promise")
        if not len(candidates):
            return terms[weights > 0], weights[weights > 0], bias
        active_set = pa.concat_tables([active_set, candidates])
        order = np.argsort(active_set["term"].to_numpy())
        active_set = active_set.take(order)
        terms = active_set["term"].to_numpy()
        params = np.append(np.pad(weights, (0, len(candidates)))[order], bias)
