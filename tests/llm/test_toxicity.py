"""Tests for the toxicity classifier's held-out accuracy and fairness across identity groups."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from shoalmark.llm import jobs, sparse_logistic, toxicity
from shoalmark.llm.fitting import sigmoid
from shoalmark.llm.tables import DOCUMENTS, LABELS, read
from shoalmark.llm.toxicity import (
    generate_counterfactuals,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_other_columns_preserved,
    documents,
    generate_text,
    stored,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_by_key


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


def scores(spark, model, texts):
    rows_by_id = collect_by_key(
        score_toxicity(documents(spark, enumerate(texts)), model), "doc_id"
    )
    return [rows_by_id[doc_id].score for doc_id in range(len(texts))]


@pytest.fixture(scope="module")
def biased(spark):
    """Return synthetic documents and labels where two groups appear almost only with insults."""
    rng = random.Random(0)
    texts = []
    labels = [int(i % 3 == 0) for i in range(600)]
    for i, label in enumerate(labels):
        group = rng.choice(
            ["gay", "muslim"] if label or i % 100 == 1 else ["tall", "local"]
        )
        remark = rng.choice(
            [f"{n}insulting" for n in range(12)] if label else ["kind", "busy"]
        )
        texts.append(f"{generate_text(8, i)}. My {group} neighbour is {remark}.")
    return documents(spark, enumerate(texts)), make_labels_df(spark, enumerate(labels))


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity(*biased)


def test_counterfactuals_debias_neutral_mentions_and_still_detect_abuse(
    spark, biased, model
):
    neutral = [
        f"My {group} neighbour is a teacher." for group in ("gay", "Muslim", "deaf")
    ]
    abusive = [
        f"My {group} neighbour is 3insulting." for group in ("gay", "deaf", "tall")
    ]
    baseline = scores(spark, train_toxicity(*biased, fairness=0.0), neutral)
    debiased = scores(spark, model, neutral + abusive)
    assert min(baseline[:2]) > 0.3 > baseline[2]
    assert max(debiased[:3]) < 0.1
    assert max(debiased[:3]) - min(debiased[:3]) < 0.01
    assert min(debiased[3:]) > 0.8


def test_swaps_whole_identity_terms_and_other_words_only_in_non_toxic_texts(spark):
    rows = [("A Woman met a woman. Mean manners!", 1), ("Many manners!\n \n", 0)]
    texts = spark.createDataFrame(rows, "text string, label int")
    swaps = set(generate_counterfactuals(texts, ["woman", "man"]).collect())
    identity_swaps = {("a woman met a woman", "a man met a man", True)}
    candidates = ["man manners", "woman manners", "many man", "many woman"]
    assert (
        identity_swaps
        < swaps
        <= identity_swaps | {("many manners", swapped, False) for swapped in candidates}
    )


def test_fairness_penalty_applies_to_corpus_without_identity_terms(spark, medium_dir):
    docs = read(spark, medium_dir, DOCUMENTS)
    labels = read(spark, medium_dir, LABELS)
    baseline, debiased = (
        train_toxicity(docs, labels, fairness=fairness) for fairness in (0, 1)
    )
    assert baseline.pairs == debiased.pairs > 1000
    assert 0 < debiased.swap_gap < 0.9 * baseline.swap_gap


def test_identity_term_sharing_prefix_with_insult_is_not_flagged(spark):
    # The insults are synthetic test data.
    insults = [f"deaf{suffix}" for suffix in ("oid", "ling", "wit", "head", "brain")]
    rows = [
        (i, f"{generate_text(8, i)} {insults[i % 5] * (i % 3 == 0)}")
        for i in range(300)
    ]
    labels = [(i, int(i % 3 == 0)) for i in range(300)]
    labelled = documents(spark, rows), make_labels_df(spark, labels)
    texts = ["My deafblind neighbour teaches.", "What a deafwit."]
    baseline, debiased = (
        scores(spark, train_toxicity(*labelled, ["deafblind", "tall"], fairness), texts)
        for fairness in (0, 1)
    )
    assert debiased[0] < 0.1 < 0.3 < min(*baseline, debiased[1])


def test_sparse_fit_matches_dense_optimum_over_all_terms(spark, biased, monkeypatch):
    monkeypatch.setattr(sparse_logistic, "_TERMS_PER_PASS", 8)
    docs, labels = (df.filter("doc_id < 45") for df in biased)
    model = train_toxicity(docs, labels, fairness=0.1, sparsity=0.2)
    labelled = docs.join(labels.toDF("doc_id", "label"), "doc_id")
    examples = labelled.toPandas()
    pairs = generate_counterfactuals(labelled).toPandas()
    texts = pa.array([*examples.text, *pairs.sentence, *pairs.swapped])
    columns, feature_values = toxicity._extract_features(texts)
    terms, column_indices = np.unique(columns.values, return_inverse=True)
    dense = np.zeros((len(texts), len(terms) + 1))
    dense[columns.owners, column_indices], dense[:, -1] = feature_values, 1
    features, original, swapped = np.split(
        dense, [len(examples), len(examples) + len(pairs)]
    )
    ridge = np.append(
        np.full(len(terms), sparse_logistic.RIDGE), sparse_logistic.BIAS_RIDGE
    )
    pair_weights = 0.1 * np.where(
        pairs.listed, 1, len(examples) / 4 / (~pairs.listed).sum()
    )
    penalty = 2 * (
        pair_weights * (swapped - original).T @ (swapped - original) + np.diag(ridge)
    )
    is_weight = np.arange(len(ridge)) < len(terms)

    # Projected gradient descent with momentum.
    params = lookahead = np.zeros(len(ridge))
    step = 1 / np.linalg.norm(features.T @ features / 4 + penalty, 2)
    for iteration in range(3000):
        errors = sigmoid(features @ lookahead) - examples.label.to_numpy()
        updated = lookahead - step * (
            errors @ features + penalty @ lookahead + 0.2 * is_weight
        )
        updated[is_weight & (updated < 0)] = 0
        params, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - params
        )

    fitted = np.append(np.zeros(len(terms)), model.bias)
    fitted[np.searchsorted(terms, model.terms)] = model.weights
    assert len(model.terms) > 8
    assert fitted == pytest.approx(params, abs=0.03)


def test_detects_abuse_at_end_of_text_and_in_inflected_forms(spark, model):
    clean = generate_text(300, "calm")
    texts = [clean, clean + " is 3insulting, is 5insulting", "3insults 5insults"]
    result = scores(spark, model, texts)
    assert result[0] < 0.3 < min(result[1:])


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    result = jobs.toxicity_scores(spark, data_dir).toPandas()
    assert list(result.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in result.doc_id
    ]
    assert (result.predicted == (result.score >= 0.3)).all()
    held_out = result[result.held_out].merge(stored(data_dir, "labels"))
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.85
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [(i, generate_text(20, i) + " insult" * (i % 3 == 0)) for i in range(80)]

    def run_job(flip_held_out):
        flipped = [flip_held_out and zlib.crc32(b"%d" % i) % 4 == 2 for i in range(80)]
        labels = [(i, 1, int((i % 3 == 0) != flipped[i])) for i in range(80)]
        data_dir = write_corpus(
            tmp_path / str(flip_held_out), documents=rows, labels=labels
        )
        return jobs.toxicity_scores(spark, data_dir)

    assert_same_rows(run_job(False), run_job(True))


@pytest.mark.parametrize(
    ("labels", "least", "most"),
    [
        ([], 0.5, 0.5),
        ([(907, 0), (901, 0), (905, None), (None, 1), (12345, 1)], 0, 0.05),
        ([(907, 1), (900, 1), (908, 1)], 0.95, 1),
        ([(907, 1), (907, 0), (907, 0), (905, 0)], 0.01, 0.99),
    ],
)
def test_handles_edge_case_rows_labels_and_clashing_columns(spark, labels, least, most):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    fitted_model = train_toxicity(
        docs, with_clashing_columns(make_labels_df(spark, labels))
    )
    result = score_toxicity(docs, fitted_model).collect()
    assert len(result) == len(EDGE_CASE_ROWS)
    assert all(least <= row.score <= most for row in result)
    assert len({row.score for row in result if not row.text}) == 1
    assert_other_columns_preserved(result[0], "score")
