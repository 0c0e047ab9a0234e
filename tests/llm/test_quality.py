"""Tests for ordinal quality grading on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, xxhash64

from shoalmark.llm import jobs, quality, recipe
from shoalmark.llm.documents import bounded_sample, sample_labelled_texts
from shoalmark.llm.quality import grade_quality, train_quality
from shoalmark.llm.tables import DOCUMENTS, LABELS, read
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_other_columns_preserved,
    documents,
    stored,
    with_clashing_columns,
    words,
)


def make_ratings_df(spark, rows):
    rows = [(doc_id, None if grade is None else float(grade)) for doc_id, grade in rows]
    return spark.createDataFrame(rows, "doc_id long, grade double")


def generate_noisy_text(seed, grade):
    """Generate deliberately corrupted synthetic text, with more noise for lower grades."""
    rng = random.Random(seed)
    return " ".join(
        w + "###" * (rng.random() < (5 - grade) / 5) for w in words(200, seed)
    )


def test_model_learns_five_ordered_grades(spark):
    docs = documents(
        spark, [(i, generate_noisy_text(i, 1 + i % 5)) for i in range(700)]
    )
    model = train_quality(
        docs, make_ratings_df(spark, [(i, 1 + i % 5) for i in range(500)])
    )
    assert model.grades == (1, 2, 3, 4, 5)
    assert (np.diff(model.thresholds) > 0).all()

    held_out = docs.filter("doc_id >= 500").orderBy("doc_id")
    results = [
        grade_quality(held_out, model, grade).toPandas() for grade in range(1, 7)
    ]
    true_grades = 1 + results[3].doc_id % 5
    graded = results[3]
    assert (graded.expected_grade - true_grades).abs().mean() < 0.3
    assert (graded.kept == (true_grades >= 4)).mean() > 0.95
    tail_probs = np.array([result.tail_probability for result in results])
    assert (tail_probs[0] == 1).all() and (tail_probs[-1] == 0).all()
    assert (np.diff(tail_probs, axis=0) <= 0).all()
    assert tail_probs.sum(axis=0) == pytest.approx(graded.expected_grade)


def test_predicts_grade_priors_for_uninformative_texts(spark):
    grades = [0] * 20 + [1] * 30 + [2] * 50
    docs = documents(spark, [(i, "word" + " " * i) for i in range(100)])
    model = train_quality(docs, make_ratings_df(spark, enumerate(grades)))
    tail_probs = [
        grade_quality(docs, model, grade).first().tail_probability for grade in (1, 2)
    ]
    assert tail_probs == pytest.approx([0.8, 0.5], abs=0.01)


def test_fit_matches_dense_likelihood_reference(spark):
    grades = np.arange(60) % 3
    rng, vocabulary = random.Random(0), ["good", "Fine.", "so", "###", "9x"]
    texts = [
        " ".join(rng.choices(vocabulary, [1 + g, 1, 1, 3 - g, 1], k=12)) for g in grades
    ]
    docs = documents(spark, enumerate(texts))
    model = train_quality(docs, make_ratings_df(spark, enumerate(grades)), ridge=0.05)
    columns, feature_values = quality._extract_features(pa.array(texts))
    feature_ids, column_indices = np.unique(columns.values, return_inverse=True)
    dense = np.zeros((len(texts), len(feature_ids)))
    dense[columns.owners, column_indices] = feature_values

    def predict_tail_probs(params):
        return 1 / (1 + np.exp(params[-2:] - (dense @ params[:-2])[:, None]))

    def loss(params):
        grade_probs = -np.diff(predict_tail_probs(params), prepend=1, append=0)
        return (
            0.05 * params[:-2] @ params[:-2]
            - np.log(grade_probs[np.arange(60), grades]).sum()
        )

    def gradient(func, params):
        steps = 1e-4 * np.eye(len(params))
        return (
            np.array([func(params + step) - func(params - step) for step in steps])
            / 2e-4
        )

    params = np.append(np.zeros(len(feature_ids)), [-1, 1])
    for _ in range(10):
        params -= np.linalg.solve(
            gradient(lambda x: gradient(loss, x), params), gradient(loss, params)
        )
    graded = grade_quality(docs, model, 1).orderBy("doc_id").toPandas()
    assert graded.expected_grade.to_numpy() == pytest.approx(
        predict_tail_probs(params).sum(axis=1), abs=0.02
    )


def test_held_out_accuracy(spark, medium_dir):
    docs = read(spark, medium_dir, DOCUMENTS)
    labels = read(spark, medium_dir, LABELS)
    is_held_out = col("doc_id") % 3 == 0
    model = train_quality(docs, recipe.labels_to_grades(labels.filter(~is_held_out)))
    held_out = (
        grade_quality(docs, model, 1)
        .join(labels.filter(is_held_out), "doc_id")
        .toPandas()
    )
    assert held_out.kept[held_out.quality == 1].mean() > 0.97
    assert held_out.kept[held_out.quality == 0].mean() < 0.2


def test_job_grades_every_document(spark, small_dir):
    result = jobs.quality_grades(spark, small_dir).toPandas()
    assert sorted(result.doc_id) == sorted(stored(small_dir, "documents").doc_id)
    assert result.expected_grade.between(0, 2).all()
    assert 0.7 < result.kept.mean() < 0.95


def test_sample_size_is_bounded_with_duplicate_ids(spark):
    docs = documents(spark, [(i % 20, f"text {i}") for i in range(200)])
    ratings = make_ratings_df(spark, [(i, 1) for i in range(1000)])
    assert sample_labelled_texts(docs, ratings, "grade", 7).count() == 7


def test_sample_selects_lowest_hash_rows_despite_many_duplicates(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, id, -1) AS value")
    expected = df.distinct().orderBy(xxhash64("value")).limit(50)
    assert bounded_sample(df, 50).collect() == expected.collect()


def test_rejects_too_many_grades(spark):
    docs = documents(spark, [(i, f"text {i}") for i in range(5)])
    with pytest.raises(ValueError, match="more than 4 grades"):
        train_quality(
            docs, make_ratings_df(spark, zip(range(5), range(5))), max_grades=4
        )


@pytest.mark.parametrize(
    ("ratings", "wordless"),
    [
        ([], (None, None, True)),
        ([(907, 2), (905, None), (908, float("nan")), (None, 0)], (2, 1, True)),
        ([(905, 2), (907, 2), (907, 1), (903, 0), (900, 0)], (0, 0, False)),
    ],
)
def test_handles_edge_case_rows_ratings_and_clashing_columns(spark, ratings, wordless):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    model = train_quality(docs, with_clashing_columns(make_ratings_df(spark, ratings)))
    result = grade_quality(docs, model, min_grade=1).collect()
    assert len(result) == len(EDGE_CASE_ROWS)
    blank = [row for row in result if row.doc_id in (900, 901, 902)]
    assert {(row.expected_grade, row.tail_probability, row.kept) for row in blank} == {
        wordless
    }
    assert all(row.kept for row in result if row.doc_id in (905, 907))
    assert_other_columns_preserved(result[0], "kept")
