"""A toxicity classifier regularised to score a sentence the same whichever group it mentions.

Abuse often names its target, so a baseline classifier learns that identity terms are toxic.
Counterfactual logit pairing (Garg et al., "Counterfactual fairness in text classification through
robustness", AIES 2019) swaps these terms in labelled sentences and penalises any change in score.
No list of identity terms is complete, especially across languages. In a non-toxic sentence with no
listed term, any word is therefore treated as a potential identity term and may be swapped too.

The model is a logistic regression on hashed unigrams, bigrams and stems; the stems generalise
across forms of a word. Weights are non-negative, so polite words cannot offset abuse.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    col,
    concat_ws,
    explode,
    get,
    lit,
    lower,
    make_valid_utf8,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    when,
    xxhash64,
)

from shoalmark.cluster.parallel import run_concurrently
from shoalmark.cluster.scratch import stage
from shoalmark.cluster.tiles import every, get_shuffle_partitions
from shoalmark.llm.documents import (
    bounded_sample,
    apply_text_udf,
    sample_labelled_texts,
)
from shoalmark.llm.fitting import SPARSE_ROW, SparseRows, sigmoid
from shoalmark.llm.sparse_logistic import TrainingExamples, fit_sparse_logistic
from shoalmark.llm.words import (
    RaggedArray,
    normalise_texts,
    hash_spans,
    hash_ngrams,
    utf8_bytes,
    word_bounds,
)

# Neutral identity terms for gender, sexual orientation, religion, origin, and age or disability.
IDENTITY_TERMS = (
    *(
        "woman",
        "women",
        "man",
        "men",
        "female",
        "male",
        "transgender",
        "trans",
        "nonbinary",
    ),
    *("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    *(
        "muslim",
        "muslims",
        "jewish",
        "jews",
        "christian",
        "christians",
        "catholic",
        "hindu",
    ),
    *("buddhist", "sikh", "atheist"),
    *(
        "black",
        "white",
        "asian",
        "african",
        "european",
        "american",
        "arab",
        "latino",
        "hispanic",
    ),
    *("mexican", "chinese", "indian", "immigrant", "immigrants", "refugee", "refugees"),
    *("elderly", "young", "disabled", "deaf", "blind", "autistic"),
)

_NUM_FEATURES = 1 << 31
_SWAPS_PER_SENTENCE = 4
_GUESSES_PER_EXAMPLE = 1 / 4
_STEM_BYTES = (4, 6)
_TYPICAL_WORD_COUNT = 200


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model whose logit is ``bias`` plus a weighted sum over the hashed ``terms``.

    ``swap_gap`` is the RMS logit difference over the counterfactual ``pairs`` used in training.
    """

    terms: np.ndarray
    weights: np.ndarray
    bias: float
    pairs: int = 0
    swap_gap: float = 0.0


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return unigram, bigram and stem hashes, their row indices, and each text's word count."""
    data = utf8_bytes(normalise_texts(texts))
    starts, ends = word_bounds(data)
    words = RaggedArray(hash_spans(data.values, starts.values, ends), starts.offsets)
    term_groups = [words, hash_ngrams(words, 2)]
    for stem_size in _STEM_BYTES:
        stem_starts = starts.where(ends - starts.values > stem_size)
        stems = ~hash_spans(
            data.values, stem_starts.values, stem_starts.values + stem_size
        )
        term_groups.append(RaggedArray(stems, stem_starts.offsets))
    hashes = (
        np.concatenate([group.values for group in term_groups]).view(np.int64)
        & _NUM_FEATURES - 1
    )
    return hashes, np.concatenate([group.owners for group in term_groups]), words.sizes


def _bm25_term_weights(
    terms: np.ndarray, row_indices: np.ndarray, word_counts: np.ndarray
) -> SparseRows:
    """Compute the weight of each term in each text.

    As in BM25, term frequency saturates and is normalised by text length.
    """
    columns, term_freqs = SparseRows.count(
        row_indices, terms, len(word_counts), _NUM_FEATURES
    )
    length_norm = np.repeat(1 + word_counts / _TYPICAL_WORD_COUNT, columns.sizes) / 2
    return SparseRows(columns, 2 * term_freqs / (term_freqs + length_norm))


def _extract_features(texts: pa.Array) -> SparseRows:
    return _bm25_term_weights(*_extract_terms(texts))


def generate_counterfactuals(
    texts: DataFrame,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    max_pairs: int = 20_000,
) -> DataFrame:
    """Pair each sampled ``sentence`` with a ``swapped`` version that mentions another group.

    Half of ``max_pairs`` is sampled from sentences with a ``listed`` identity term, and every
    occurrence is replaced. The other half is sampled from the remaining sentences of texts with
    ``label`` 0, and one arbitrary word is replaced with an identity term.
    """
    terms = list(dict.fromkeys(term.lower() for term in identity_terms))
    if len(terms) < 2:
        raise ValueError(
            "Name two identity terms or more; set fairness to 0 to do without swaps."
        )
    term_pattern = (
        rf"(?U)\b(?:{'|'.join(map(re.escape, sorted(terms, key=len, reverse=True)))})\b"
    )
    sentence = col("sentence")
    is_listed = col("listed")
    sentences = stage(
        texts.select(
            "label", explode(split(lower("text"), r"[.!?\n]+")).alias("sentence")
        )
        .withColumn("listed", sentence.rlike(term_pattern))
        .filter(is_listed | ((col("label") == 0) & sentence.rlike(r"\S")))
        .drop("label")
    )
    sample_size = max_pairs // (2 * _SWAPS_PER_SENTENCE)
    samples = (
        bounded_sample(sentences.filter(is_listed == flag), sample_size)
        for flag in (True, False)
    )
    candidates = array_remove(lit(terms), regexp_extract(sentence, term_pattern, 0))
    replacement = get(candidates, pmod(F.hash(sentence, "swap"), size(candidates)))
    words = regexp_extract_all(sentence, lit(r"\S+"), 0)
    word_idx = pmod(F.hash("swap", sentence), size(words))
    swapped_parts = (
        F.slice(words, 1, word_idx),
        replacement,
        F.slice(words, word_idx + 2, size(words)),
    )
    swapped = when(is_listed, regexp_replace(sentence, lit(term_pattern), replacement))
    return (
        DataFrame.union(*samples)
        .repartition(get_shuffle_partitions(texts))
        .withColumn("swap", every(_SWAPS_PER_SENTENCE))
        .select(
            sentence,
            swapped.otherwise(concat_ws(" ", *swapped_parts)).alias("swapped"),
            is_listed,
        )
    )


def _feature_deltas(before: pa.Array, after: pa.Array) -> pa.Array:
    return _extract_features(after).minus(_extract_features(before)).to_arrow()


def _collect_swap_deltas(pairs: DataFrame) -> tuple[SparseRows, np.ndarray]:
    """Collect each pair's feature delta, which has only a few terms, and its ``listed`` flag."""
    texts = map(make_valid_utf8, ("sentence", "swapped"))
    delta = arrow_udf(_feature_deltas, SPARSE_ROW)(*texts).alias("change")
    sort_key = xxhash64("sentence", "swapped").alias("order")
    swaps = pairs.select(delta, "listed", sort_key).toArrow().sort_by("order")
    return SparseRows.from_arrow(swaps["change"]), swaps["listed"].to_numpy()


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    fairness: float = 1.0,
    sparsity: float = 0.2,
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Fit a model to the documents that ``labels`` marks as ``toxic`` (1) or non-toxic (0).

    Training uses a sample of at most ``max_examples`` whole labelled documents, and up to as many
    sentence pairs from ``generate_counterfactuals``. Any term in them can receive a weight, subject
    to the L1 penalty ``sparsity``. ``fairness`` scales the penalty on the squared logit difference
    for each swap of a listed identity term; 0 disables it. Swaps of other words are speculative, so
    their combined weight equals one listed swap per four examples.

    Null labels are ignored and texts are deduplicated. All texts score low if there are no toxic
    examples, high if there are no non-toxic ones, and 0.5 if there are none (e.g. empty input).
    """
    labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("toxic")
    )
    texts = stage(sample_labelled_texts(docs, labels, "toxic", max_examples))
    examples, (deltas, is_listed) = run_concurrently(
        docs.sparkSession,
        [
            lambda: TrainingExamples.store(texts, _extract_features, sparsity),
            lambda: _collect_swap_deltas(
                generate_counterfactuals(texts, identity_terms, max_examples)
            ),
        ],
    )
    unlisted_weight = (
        _GUESSES_PER_EXAMPLE
        * len(examples.labels)
        / max(np.count_nonzero(~is_listed), 1)
    )
    penalties = fairness * np.where(is_listed, 1, unlisted_weight)
    terms, weights, bias = fit_sparse_logistic(examples, deltas, penalties)
    logit_diffs = deltas.restricted(terms).times(weights)
    swap_gap = float(np.sqrt(logit_diffs @ logit_diffs / max(len(logit_diffs), 1)))
    return ToxicityModel(terms, weights, bias, len(logit_diffs), swap_gap)


def _predict_scores(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    terms, row_indices, word_counts = _extract_terms(texts)
    term_indices = np.searchsorted(model.terms, terms)
    is_known = np.append(model.terms, -1)[term_indices] == terms
    features = _bm25_term_weights(
        term_indices[is_known], row_indices[is_known], word_counts
    )
    return pa.array(sigmoid(features.times(model.weights) + model.bias))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1] and ``predicted``, which is 1 if ``score >= threshold``.

    Case and punctuation are ignored, and long texts are not truncated. Null or empty text scores
    the same as text with no known terms. Rows are scored independently, so duplicates get the same
    score and empty input returns no rows. Existing ``score`` and ``predicted`` columns are
    overwritten; all other columns are preserved.
    """
    score = apply_text_udf(partial(_predict_scores, model), "double")
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )
