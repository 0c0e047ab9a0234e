"""Tests for the batch kernels against pure Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shoalmark.llm.fitting import minimise
from shoalmark.llm.words import distinct, hash_ngrams, hash_words, chunk_by_size

TEXTS = st.lists(st.text("ab é\t\n\x0b\x00\x1f ", max_size=40), min_size=2, max_size=6)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes = hash_words(pa.array(texts)[1:]).rows()
    words = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts[1:]]
    assert list(map(len, hashes)) == list(map(len, words))
    pairs = {pair for row in zip(words, hashes) for pair in zip(*row)}
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingles_do_not_cross_text_boundaries(texts, width):
    result = distinct(hash_ngrams(hash_words(pa.array(texts)), width, keep_short=True))
    for text, shingles in zip(texts, result.rows()):
        words = text.encode().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        assert len(shingles) == len(
            {tuple(words[start : start + width]) for start in starts}
        )
        unbatched = hash_ngrams(hash_words(pa.array([text])), width, keep_short=True)
        assert set(shingles) == set(unbatched.values)


def test_chunks_cover_each_item_exactly_once():
    sizes = np.array([1, 50, 2, 2, 2, 9, 0, 3])
    assert [i for chunk in chunk_by_size(sizes, 5) for i in range(8)[chunk]] == list(
        range(8)
    )


def test_minimise_respects_lower_bounds():
    target = np.array([3.0, -2.0, -1.0])
    scales = np.array([1.0, 100.0, 0.1])

    def objective(params):
        return scales @ (params - target) ** 2, 2 * scales * (params - target)

    solution = minimise(
        objective, np.ones(3), np.array([0, 0, -np.inf]), tolerance=1e-14
    )
    assert np.allclose(solution, [3, 0, -1], atol=1e-4)
