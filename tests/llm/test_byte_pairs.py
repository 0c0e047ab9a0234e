"""Test byte-level BPE for parity with tiktoken and lossless round trips."""

import base64
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shoalmark.llm import byte_pairs, jobs, recipe
from shoalmark.llm.byte_pairs import BytePairVocabulary, Codec, decode_ids, encode_texts
from shoalmark.llm.perfect_hash import PerfectHash
from shoalmark.llm.pre_tokens import all_unicode_characters
from shoalmark.llm.tokens import read_definition
from shoalmark.llm.words import mix64
from tests.llm.brute_force import sha256
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_other_columns_preserved,
    documents,
    stored,
    with_clashing_columns,
)

FRAGMENTS = [*"aZ1.,'! \n\téΣ世́ 　\x85\x1c\x00", "'s", "the", "ing", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return recipe.load_byte_pair_vocabulary()


def make_tiktoken_encoder(vocabulary):
    options = {"mergeable_ranks": vocabulary.ranks(), "special_tokens": {}}
    return tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, **options
    ).encode_ordinary


def make_vocabulary(ranks):
    ranks = {bytes([byte]): byte for byte in range(256)} | ranks
    lines = (
        f"{base64.b64encode(token).decode()} {rank}" for token, rank in ranks.items()
    )
    return BytePairVocabulary("\n".join(lines))


@pytest.mark.parametrize("size", [1, 2, 3, 10, 257, 60_000])
def test_hash_is_perfect_and_minimal(size):
    keys = mix64(np.arange(2 * size, dtype=np.uint64))
    slots = PerfectHash(keys[:size]).slots(keys)
    assert sorted(slots[:size]) == list(range(size))
    assert 0 <= slots.min() and slots.max() < size


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(name):
    vocabulary = BytePairVocabulary(read_definition(name))
    codec = Codec(vocabulary.ranks(), vocabulary.pattern)
    reference = make_tiktoken_encoder(vocabulary)
    fragment_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)

    @settings(database=None, deadline=None, max_examples=300)
    @given(st.lists(fragment_texts | st.text(), min_size=1))
    def check(texts):
        ids = codec.encode(pa.array(texts))
        assert ids.to_pylist() == list(map(reference, texts))
        assert codec.decode(ids).to_pylist() == list(map(str.encode, texts))

    check()


def test_letter_and_digit_classes_match_tiktoken():
    # A marker merges with the next character's first byte if and only if they share a pre-token.
    pairs = [bytes([marker, byte]) for marker in b"a1" for byte in range(128, 256)]
    vocabulary = make_vocabulary({pair: rank for rank, pair in enumerate(pairs, 256)})
    codec = Codec(vocabulary.ranks(), vocabulary.pattern)
    reference = make_tiktoken_encoder(vocabulary)
    # Unicode has letters and digits only in its first four planes.
    characters = all_unicode_characters()[: 4 << 16]
    for marker in "a1":
        texts = [
            marker.join(characters[i : i + 64]) for i in range(0, len(characters), 63)
        ]
        assert codec.encode(pa.array(texts)).to_pylist() == list(map(reference, texts))


def test_whole_tokens_skip_merge_heap_and_ties_merge_leftmost_first():
    vocabulary = make_vocabulary({b"aa": 300, b"ab": 301, b"xyz": 400})
    codec = Codec(vocabulary.ranks(), vocabulary.pattern)
    assert codec.encode(pa.array(["xyz", "aa", "!"])).to_pylist() == [
        [400],
        [300],
        [33],
    ]
    assert not codec.merges
    assert codec.encode(pa.array(["aaab", "aab", "xyzz"])).to_pylist() == [
        [300, 301],
        [300, 98],
        [*b"xyzz"],
    ]


def test_merge_cache_is_bounded_and_eviction_preserves_ids(vocabulary, monkeypatch):
    monkeypatch.setattr(byte_pairs, "_REMEMBERED_MERGES", 5)
    codec = Codec(vocabulary.ranks(), vocabulary.pattern)
    reference = make_tiktoken_encoder(vocabulary)
    texts = [" ".join("zq" * size for size in range(2, end)) for end in (6, 20, 12)]
    for text in texts:
        assert codec.encode(pa.array([text])).to_pylist() == [reference(text)]
        assert 0 < len(codec.merges) <= 5


def test_rejects_invalid_vocabularies(spark, vocabulary):
    cases = {
        "every byte": BytePairVocabulary("YQ== 0"),
        "rank of its own": make_vocabulary({b"ab": 7}),
        "capturing groups": replace(vocabulary, pattern="(a)|."),
    }
    for message, invalid_vocabulary in cases.items():
        with pytest.raises(ValueError, match=message):
            encode_texts(documents(spark, []), invalid_vocabulary)


def test_edge_case_rows_and_clashing_columns(spark, vocabulary):
    long_word = "".join(random.Random(0).choices("thering", k=30_000))
    docs = with_clashing_columns(documents(spark, [*EDGE_CASE_ROWS, (950, long_word)]))
    result = decode_ids(encode_texts(docs, vocabulary), vocabulary).collect()
    assert len(result) == len(EDGE_CASE_ROWS) + 1
    reference = make_tiktoken_encoder(vocabulary)
    for row in result:
        assert (row.ids, row.decoded) == (
            reference(row.text or ""),
            (row.text or "").encode(),
        )
    assert_other_columns_preserved(result[0], "ids")


def test_invalid_utf8_becomes_replacement_characters(spark, vocabulary):
    # Synthetic text with deliberately invalid UTF-8.
    docs = spark.range(1).select(lit(b"a\xff").cast("string").alias("text"))
    assert (
        encode_texts(docs, vocabulary, round_trip=True).first().decoded == "a�".encode()
    )


def test_decode_handles_empty_and_invalid_ids(spark):
    id_lists = [[97, 300, 195], [], None, [97, None], [-1], [299], [301], [2**40]]
    df = spark.createDataFrame(zip(id_lists), "ids array<long>")
    result = decode_ids(df, make_vocabulary({b"bc": 300})).collect()
    assert [row.decoded for row in result] == [b"abc\xc3", b"", b"", *[None] * 5]


def test_job_matches_tiktoken_on_full_corpus(spark, medium_dir, vocabulary):
    docs = stored(medium_dir, "documents")
    encoded = map(make_tiktoken_encoder(vocabulary), docs.text)
    assert sorted(jobs.byte_pair_round_trip(spark, medium_dir).collect()) == sorted(
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in zip(docs.doc_id, docs.text, encoded)
    )
