"""Select item-sized windows in benchmark items and documents, and compute their CGK keys.

An item that allows ``k`` edits is split into ``k + 1`` segments, so any near-duplicate contains at
least one unedited segment. The first words of each segment form an anchor. A window extends by the
item's length on both sides of the anchor and is embedded outwards, so the CGK walks over an item
and its near-duplicate start aligned. In a document, windows are placed at every candidate anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shoalmark.llm.bloom import find_possible_members
from shoalmark.llm.cgk import Embedding, calibrate_embedding
from shoalmark.llm.words import (
    GOLDEN_GAMMA,
    RaggedArray,
    normalise_texts,
    hash_words,
    mix64,
    chunk_by_size,
    concat_ranges,
)

INDEX_SCHEMA = "key long, item long, length int, first_anchor int, last_anchor int"
CANDIDATES_TYPE = (
    "array<struct<words:binary,keys:array<struct<key:long,first:int,last:int>>>>"
)

_MAX_ANCHOR_WIDTH = 5

# Longer walks would rarely realign. Subsequent anchors cover the text beyond this limit.
_MAX_WINDOW_SIZE = 1024

# Repetitive text yields the same key many times. Deduplicate keys within zones of this many words.
_ZONE_WORDS = 1024

_WINDOWS_PER_BATCH = 1024
_ITEM_WORDS_PER_BATCH = 1 << 15


def allowed_edits(lengths: np.ndarray, max_edit_ratio: float) -> np.ndarray:
    """Return the maximum number of edits allowed in a near-duplicate, for each item length."""
    return (lengths * max_edit_ratio + 1e-9).astype(int)


def _window_size(lengths: np.ndarray) -> np.ndarray:
    """Round each item length up to a power of two, capped at ``_MAX_WINDOW_SIZE``."""
    return np.minimum(1 << np.ceil(np.log2(lengths)).astype(int), _MAX_WINDOW_SIZE)


def _select_anchors(
    lengths: np.ndarray, max_edit_ratio: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the item index, offset and width of every anchor for items of the given lengths."""
    counts = allowed_edits(lengths, max_edit_ratio) + 1
    item_idx = np.repeat(np.arange(len(lengths)), counts)
    segment_idx = concat_ranges(0, counts)
    start, end = (
        (segment_idx + shift) * lengths[item_idx] // counts[item_idx]
        for shift in (0, 1)
    )
    return item_idx, start, np.minimum(end - start, _MAX_ANCHOR_WIDTH)


def word_symbols(texts: pa.Array) -> RaggedArray:
    """Return a non-zero 32-bit hash of each word, ignoring case and punctuation."""
    words = hash_words(normalise_texts(texts))
    return RaggedArray(np.maximum(words.values.astype(np.uint32), 1), words.offsets)


def _concat_with_separators(words: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return all symbols with a 0 before and after each text, and each text's start offset."""
    starts = words.offsets + np.arange(1, len(words.offsets) + 1)
    return np.insert(words.values, words.offsets, 0), starts[:-1]


def _iter_ngram_hashes(
    symbols: np.ndarray, widths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width with the hashes of all n-grams of that width, indexed by start position."""
    hashes = symbols.astype(np.uint64)
    for width in range(1, max(widths, default=0) + 1):
        if width > 1:
            hashes = hashes[:-1] * GOLDEN_GAMMA + symbols[width - 1 :]
        if width in widths:
            yield width, mix64(hashes)


def _aggregate_key_spans(
    zones: np.ndarray, keys: np.ndarray, positions: np.ndarray
) -> list[np.ndarray]:
    """Return each zone's distinct keys with their first and last positions, ordered by zone."""
    order = np.lexsort([keys, zones])
    zones, keys, positions = zones[order], keys[order], positions[order]
    group_starts = np.flatnonzero(
        (np.diff(zones, prepend=-1) != 0) | (np.diff(keys, prepend=0) != 0)
    )
    return [
        keys[group_starts],
        *(
            ufunc.reduceat(positions, group_starts)
            for ufunc in (np.minimum, np.maximum)
        ),
    ]


@dataclass(frozen=True)
class WindowKeys:
    """Window key generator, with a benchmark's anchor ``widths`` and an embedding per window size."""

    share: float
    widths: set[int]
    embeddings: Mapping[int, Embedding]

    @classmethod
    def for_items(
        cls, lengths: Iterable[int], max_edit_ratio: float, recall: float
    ) -> WindowKeys:
        """Calibrate the keys to achieve the target ``recall`` on worst-case near-duplicates.

        The worst case has an edit in all but one segment, comes from the shortest item for its
        window size, and relies only on the longer side of its single intact anchor.
        """
        lengths = np.array([*lengths], int)
        embeddings = {}
        for window_size in np.unique(_window_size(lengths)).tolist():
            bucket_lengths = np.arange(window_size // 2 + 1, window_size + 1)
            edit_spacing = int(
                np.min(
                    bucket_lengths
                    // (allowed_edits(bucket_lengths, max_edit_ratio) + 1)
                )
            )
            context_length = max(0, int(bucket_lengths[0]) - _MAX_ANCHOR_WIDTH + 1) // 2
            embeddings[window_size] = calibrate_embedding(
                window_size, context_length, edit_spacing, recall
            )
        return cls(
            max_edit_ratio,
            set(_select_anchors(lengths, max_edit_ratio)[2].tolist()),
            embeddings,
        )

    def _keys(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        anchor_hashes: np.ndarray,
        width: int,
        window_size: int,
    ) -> Iterator[np.ndarray]:
        """Yield keys for the windows at ``positions``, in batches of two rows: keys and positions."""
        for batch_start in range(0, len(positions), _WINDOWS_PER_BATCH):
            batch_positions = positions[batch_start : batch_start + _WINDOWS_PER_BATCH]
            for backward, origins in (
                (False, batch_positions + width),
                (True, batch_positions - 1),
            ):
                raw_keys = (
                    self.embeddings[window_size].keys(symbols, origins, backward).T
                )
                window_idx = batch_start + np.nonzero(raw_keys)[0]
                keys = mix64(
                    mix64(raw_keys[raw_keys > 0]) + anchor_hashes[window_idx] + backward
                )
                yield np.vstack([keys.view(np.int64), positions[window_idx]])

    def index(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``INDEX_SCHEMA`` rows for items with an ``item`` ID, ``length`` and binary ``words``.

        Rows with null anchor positions hold a hash used to detect anchors instead of a window key.
        """
        for batch in batches:
            for chunk in chunk_by_size(
                batch["length"].to_numpy(), _ITEM_WORDS_PER_BATCH
            ):
                yield from self._index(batch[chunk])

    def _index(self, items: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        lengths = items["length"].to_numpy().astype(int)
        words = np.frombuffer(b"".join(items["words"].to_pylist()), np.uint32)
        symbols, starts = _concat_with_separators(RaggedArray.of_sizes(words, lengths))

        def build_batch(
            keys: np.ndarray, first: np.ndarray, last: np.ndarray | None
        ) -> pa.RecordBatch:
            item_idx = np.searchsorted(starts, first, "right") - 1
            columns = {name: items[name].take(item_idx) for name in ("item", "length")}
            for name, positions in (("first_anchor", first), ("last_anchor", last)):
                anchor_offsets = (
                    pa.nulls(len(item_idx))
                    if last is None
                    else pa.array(positions - starts[item_idx])
                )
                columns[name] = anchor_offsets.cast(pa.int32())
            return pa.record_batch({"key": keys.view(np.int64), **columns})

        item_idx, offsets, widths = _select_anchors(lengths, self.share)
        key_batches = [np.zeros((2, 0), np.int64)]
        for width, ngram_hashes in _iter_ngram_hashes(symbols, self.widths):
            for window_size in self.embeddings:
                in_group = (widths == width) & (
                    _window_size(lengths)[item_idx] == window_size
                )
                positions = (starts[item_idx] + offsets)[in_group]
                anchor_hashes = mix64(ngram_hashes[positions] + window_size)
                yield from (
                    build_batch(hashes, positions, None)
                    for hashes in (ngram_hashes[positions], anchor_hashes)
                )
                key_batches += self._keys(
                    symbols, positions, anchor_hashes, width, window_size
                )
        keys, positions = np.hstack(key_batches)
        yield build_batch(
            *_aggregate_key_spans(
                np.searchsorted(starts, positions, "right"), keys, positions
            )
        )

    def suspects(self, bloom_filter: np.ndarray, texts: pa.Array) -> pa.Array:
        """Return a ``CANDIDATES_TYPE`` array per text, empty if no key matches the Bloom filter."""
        words = word_symbols(texts)
        symbols, starts = _concat_with_separators(words)
        matches = [np.zeros((3, 0), np.int64)]
        for width, ngram_hashes in _iter_ngram_hashes(symbols, self.widths):
            ngram_hits = find_possible_members(bloom_filter, ngram_hashes)
            ngram_hits = ngram_hits[
                (symbols[ngram_hits] > 0) & (symbols[ngram_hits + width - 1] > 0)
            ]
            for window_size in self.embeddings:
                anchor_hashes = mix64(ngram_hashes[ngram_hits] + window_size)
                anchor_hits = find_possible_members(bloom_filter, anchor_hashes)
                for batch in self._keys(
                    symbols,
                    ngram_hits[anchor_hits],
                    anchor_hashes[anchor_hits],
                    width,
                    window_size,
                ):
                    keys, positions = batch[
                        :, find_possible_members(bloom_filter, batch[0])
                    ]
                    zones = (
                        np.searchsorted(starts, positions, "right")
                        + positions // _ZONE_WORDS
                    )
                    matches.append(
                        np.vstack(_aggregate_key_spans(zones, keys, positions))
                    )

        matches = np.hstack(matches)
        keys, *bounds = matches[:, np.argsort(matches[1])]
        text_idx = np.searchsorted(starts, bounds[0], "right") - 1
        candidate_idx, counts = np.unique(text_idx, return_counts=True)
        bounds = [
            (positions - starts[text_idx]).astype(np.int32) for positions in bounds
        ]
        spans = pa.StructArray.from_arrays([keys, *bounds], ["key", "first", "last"])
        candidate_words = pa.array(
            [row.tobytes() for row in words.take(candidate_idx).rows()], pa.binary()
        )
        columns = [candidate_words, RaggedArray.of_sizes(spans, counts).to_arrow()]
        entries = pa.StructArray.from_arrays(columns, ["words", "keys"])
        return RaggedArray.of_sizes(
            entries, np.bincount(candidate_idx, minlength=len(texts))
        ).to_arrow()
