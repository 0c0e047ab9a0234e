"""Cutting a batch of texts into hashed words inside a task, without a Python loop over them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """Rows of different lengths: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, lists: pa.ChunkedArray) -> RaggedArray:
        values = pc.list_flatten(lists)
        sizes = pc.list_value_length(lists)
        return cls.of_sizes(values.to_numpy(), sizes.to_numpy())

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def rows(self) -> list[np.ndarray]:
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def take(self, rows: np.ndarray) -> RaggedArray:
        starts = self.offsets[rows]
        sizes = self.offsets[rows + 1] - starts
        return RaggedArray.of_sizes(self.values[concat_ranges(starts, sizes)], sizes)

    def where(self, chosen: np.ndarray) -> RaggedArray:
        """The same rows with only the chosen values."""
        kept = np.flatnonzero(chosen)
        return RaggedArray(self.values[kept], np.searchsorted(kept, self.offsets))

    def sums(self) -> np.ndarray:
        filled = self.sizes > 0
        totals = np.zeros(len(filled), self.values.dtype)
        totals[filled] = np.add.reduceat(self.values, self.offsets[:-1][filled])
        return totals


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The ``size`` numbers from each ``start`` on, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on every other."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """The bytes of texts, none of which is null, without copying them."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return RaggedArray(values, offsets - offsets[0])


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Runs of items whose sizes add up to about ``limit``, to bound a task's working memory."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    return (slice(*bounds) for bounds in pairwise([0, *cuts.tolist(), len(sizes)]))


def normalise_texts(texts: pa.Array) -> pa.Array:
    """Lower-case the texts and put spaces in place of all but their letters and digits."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN ][^\pL\pM\pN]*", " "
    )


def word_bounds(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Where each text's words start in ``texts.values``, and where they end.

    Words are separated by ASCII white space: the bytes 9 to 13 and 32.
    """
    inside = (texts.values != 32) & (texts.values - np.uint8(9) > 4)
    joined = np.zeros(len(inside) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[texts.offsets] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    ends = np.flatnonzero(inside & ~joined[1:]) + 1
    return RaggedArray(starts, np.searchsorted(starts, texts.offsets)), ends


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty span of bytes, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    from_each_byte = np.ndarray(len(data), "<u8", padded, strides=(1,))
    reads = (ends - starts + 7) >> 3
    positions = np.repeat(starts, reads) + 8 * concat_ranges(0, reads)
    left = np.repeat(ends, reads) - positions
    content = from_each_byte[positions] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
    return RaggedArray.of_sizes(
        mix64(mix64(content) + left.view(np.uint64) * GOLDEN_GAMMA), reads
    ).sums()


def hash_words(texts: pa.Array) -> RaggedArray:
    """The 64-bit hashes of each text's words, in order."""
    data = utf8_bytes(texts)
    starts, ends = word_bounds(data)
    return RaggedArray(hash_spans(data.values, starts.values, ends), starts.offsets)


def hash_ngrams(
    words: RaggedArray, width: int, keep_short: bool = False
) -> RaggedArray:
    """A hash of every ``width`` consecutive words of each text.

    With ``keep_short``, a text that has some words but too few gets one hash for all of them.
    """
    counts = words.sizes
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(counts))
    spaced = np.zeros(len(words.values) + (width - 1) * (len(counts) + 1), np.uint64)
    spaced[concat_ranges(starts, counts)] = words.values
    hashes = np.zeros(len(spaced) - width + 1, np.uint64)
    for place in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += spaced[place : place + len(hashes)]
    sizes = np.maximum(counts - width + 1, (counts > 0) & keep_short)
    return RaggedArray.of_sizes(mix64(hashes[concat_ranges(starts, sizes)]), sizes)


def distinct(rows: RaggedArray) -> RaggedArray:
    """The different values of each row, in ascending order."""
    ordered = RaggedArray(rows.values.copy(), rows.offsets)
    for row in ordered.rows():
        row.sort()
    is_new = np.ones(len(ordered.values) + 1, bool)
    is_new[1:-1] = ordered.values[1:] != ordered.values[:-1]
    is_new[rows.offsets] = True
    return ordered.where(is_new[:-1])
