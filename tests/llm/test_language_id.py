"""Test language identification on held-out documents and rejection of uncertain predictions."""

import zlib
from itertools import permutations

import pytest
import zstandard
from pyspark.sql.functions import lit

from shoalmark.llm import jobs
from shoalmark.llm.language_id import identify_language, train_dictionaries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_other_columns_preserved,
    documents,
    generate_text,
    stored,
    with_clashing_columns,
    write_corpus,
)
from tests.support import collect_by_key


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, generate_text(200, seed, lang))
        for lang in SYLLABLES
        for seed in range(30)
    ]
    rows += [(None, "no language"), ("aa", None), ("digits", "123"), rows[0]]
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.fixture(scope="module")
def dictionaries(labelled):
    return train_dictionaries(labelled)


def test_held_out_accuracy(spark, medium_dir):
    result = jobs.document_languages(spark, medium_dir).toPandas()
    result = result.merge(stored(medium_dir, "documents"), how="right", validate="1:1")
    assert list(result.held_out) == [
        zlib.crc32(b"%d" % i) % 5 == 0 for i in result.doc_id
    ]
    assert (result.lang == result.lang_pred)[result.held_out].mean() >= 0.98
    assert result.rejected.mean() < 0.01
    assert result.score.between(0, 1).all()


def test_held_out_languages_are_excluded_from_training(spark, tmp_path):
    held_out = {i: zlib.crc32(b"%d" % i) % 5 == 0 for i in range(40)}
    langs = {
        i: "cc" if is_held_out else ("aa", "bb")[i % 2]
        for i, is_held_out in held_out.items()
    }
    rows = [(i, generate_text(60, i, lang), lang) for i, lang in langs.items()]
    result = jobs.document_languages(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert {row.lang_pred for row in result} == {"aa", "bb"}


def test_dictionaries_are_bounded_and_deterministic(labelled, dictionaries):
    assert list(dictionaries) == ["aa", "bb", "cc"]
    assert train_dictionaries(labelled.repartition(5)) == dictionaries
    small_dictionaries = train_dictionaries(
        labelled, texts_per_language=3, dictionary_bytes=1024
    )
    assert all(0 < len(content) <= 1024 for content in small_dictionaries.values())
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_dictionaries(labelled, max_languages=2)


def test_uses_full_text_and_rejects_low_margin_predictions(spark, dictionaries):
    rows = [(1, generate_text(400, "a", "aa") + " " + generate_text(4000, "b", "bb"))]
    rows.append((2, "全く別の言語です。" * 30))
    rows.append((3, generate_text(30, "c", "cc").upper().replace(" ", "!! ")))
    result = collect_by_key(
        identify_language(documents(spark, rows), dictionaries), "doc_id"
    )
    assert (result[1].lang_pred, result[3].lang_pred) == ("bb", "cc")
    assert [result[doc_id].rejected for doc_id in (1, 2, 3)] == [False, True, False]
    assert (result[2].lang_pred, result[2].score) == ("aa", 0)


def test_predictions_and_margins_match_direct_compression(spark, dictionaries):
    def compressed_size(text, content):
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        params = zstandard.ZstdCompressionParameters.from_level(
            5, source_size=max(map(len, dictionaries.values())), min_match=4
        )
        dictionary.precompute_compress(compression_params=params)
        padded = f" {text} ".encode() + bytes(64)
        return len(zstandard.ZstdCompressor(dict_data=dictionary).compress(padded))

    texts = [
        f"{generate_text(count, 'one', first, 99)} {generate_text(30 - count, 'other', second, 99)}"
        for first, second in permutations(SYLLABLES, 2)
        for count in (2, 12, 15)
    ]
    for row in identify_language(
        documents(spark, enumerate(texts)), dictionaries
    ).collect():
        ranked = sorted(
            (compressed_size(row.text, content), lang)
            for lang, content in dictionaries.items()
        )
        (best_size, best_lang), (second_size, _) = ranked[:2]
        assert (row.lang_pred, row.margin) == (
            best_lang,
            pytest.approx(1 - best_size / second_size),
        )


def test_edge_case_rows_and_clashing_columns(spark, dictionaries):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    result = identify_language(docs, dictionaries).collect()
    assert len(result) == len(EDGE_CASE_ROWS)
    undetermined = {
        (r.doc_id, r.score, r.rejected) for r in result if r.lang_pred == "und"
    }
    assert undetermined == {(doc_id, 0, True) for doc_id in (900, 901, 902, 903, None)}
    assert {row.lang_pred for row in result if row.doc_id in (905, 907, 908)} == {"aa"}
    assert_other_columns_preserved(result[0], "score", "margin")


def test_tolerates_invalid_utf8(spark, dictionaries):
    # Synthetic text with deliberately invalid UTF-8.
    invalid_text = (
        lit(generate_text(30, 1).encode() + b"\xff\xc3").cast("string").alias("text")
    )
    result = identify_language(spark.range(1).select(invalid_text), dictionaries)
    assert result.select("lang_pred").collect() == [("aa",)]


@pytest.mark.parametrize(
    ("known", "expected"), [([], ("und", True)), (["bb"], ("bb", False))]
)
def test_fewer_than_two_languages(spark, dictionaries, known, expected):
    docs = documents(spark, [(1, generate_text(50, "x", "bb"))])
    result = identify_language(
        docs, {lang: dictionaries[lang] for lang in known}
    ).first()
    assert (result.lang_pred, result.rejected) == expected
    assert 0 <= result.score <= 1
