"""Split texts into overlapping tiles per period range and detect tandem repeats in each tile.

A position *matches* at period ``p`` if the same word occurs ``p`` words later. A run is a maximal
span of matching positions plus the following ``p`` words. Each tile reports only positions in its
core, and overlaps adjacent tiles enough to determine whether those positions belong to a run.

Periods are grouped into octaves ``[low, 2 * low)``. A run in an octave has at least ``low`` matching
positions, so it must cross a boundary if boundaries are spaced ``low`` apart. Forward and backward
Z-functions at each boundary give the match length for every period in the octave (Main and Lorentz,
J. Algorithms 1984).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from shoalmark.llm.documents import DOCUMENT_KEY_COLUMNS
from shoalmark.llm.words import RaggedArray, chunk_by_size, concat_ranges

_DOCUMENT_KEY_SCHEMA = ", ".join(f"{name} long" for name in DOCUMENT_KEY_COLUMNS)
TILE_SCHEMA = f"{_DOCUMENT_KEY_SCHEMA}, low long, start long, core_start long, core_end long, words array<int>"
FRAGMENT_SCHEMA = f"{_DOCUMENT_KEY_SCHEMA}, period long, start long, end long"

_CHUNK_BYTES = 1 << 20
_PROBES = 3


def z_function(symbols: Sequence[int]) -> list[int]:
    """Return the length of the longest common prefix of ``symbols`` and each of its suffixes."""
    size = len(symbols)
    lengths, left, right = [size] * size, 0, 0
    for i in range(1, size):
        length = min(lengths[i - left], right - i) if i < right else 0
        while i + length < size and symbols[length] == symbols[i + length]:
            length += 1
        lengths[i] = length
        if i + length > right:
            left, right = i, i + length
    return lengths


def _find_boundary_matches(
    words: list[int], boundary: int, min_period: int, radius: int
) -> Iterator[tuple]:
    """Yield ``(period, start, end)`` for matches crossing a boundary, scanning ``radius`` each way.

    Skips non-primitive periods, where the repeated phrase is itself a repeat of a shorter one.
    """
    window_end = min(boundary + 2 * min_period, len(words))
    forward_z = z_function(words[boundary : window_end + radius])
    left_context = words[max(boundary - radius, 0) : boundary]
    backward_z = z_function(
        [
            *words[max(boundary + min_period - radius, 0) : window_end],
            -1,
            *left_context,
        ][::-1]
    )
    shortest_period = 1
    for period in range(min_period, window_end - boundary):
        if forward_z[period]:
            while shortest_period + forward_z[shortest_period] < period:
                shortest_period += 1
            if shortest_period == period or period % shortest_period:
                backward_length = backward_z[
                    len(left_context) + 1 + window_end - boundary - period
                ]
                yield period, boundary - backward_length, boundary + forward_z[period]


def _find_candidate_boundaries(
    tiles: RaggedArray, min_period: int, spacing: int
) -> Iterator[tuple[int, int]]:
    """Return ``(tile index, position)`` for boundaries that a match of length ``spacing`` may cross.

    At least half of such a match lies on one side of the boundary, so a few probes per side prune
    almost all boundaries in typical text. The check is vectorized across tiles.
    """
    counts = np.maximum(tiles.sizes - min_period + spacing - 1, 0) // spacing
    tile_idx = np.repeat(np.arange(len(counts)), counts)
    positions = spacing * concat_ranges(0, counts)
    words = np.pad(tiles.values, (0, 2 * min_period + spacing))
    offsets = tiles.offsets[tile_idx] + positions
    boundary_idx, period_offsets = np.nonzero(
        sliding_window_view(words, min_period)[offsets + min_period]
        == words[offsets, None]
    )
    in_bounds = (
        positions[boundary_idx] + min_period + period_offsets
        < tiles.sizes[tile_idx[boundary_idx]]
    )
    distances = np.ceil(
        (spacing - 1) // 2 * np.arange(_PROBES, 0, -1) / _PROBES
    ).astype(int)
    is_candidate = np.zeros(len(offsets), bool)
    for signed_distances in (distances, -distances):
        candidates = boundary_idx[in_bounds]
        periods = min_period + period_offsets[in_bounds]
        for distance in signed_distances:
            probe_offsets = offsets[candidates] + distance
            is_match = words[probe_offsets] == words[probe_offsets + periods]
            candidates = candidates[is_match]
            periods = periods[is_match]
        is_candidate[candidates] = True
    return zip(tile_idx[is_candidate].tolist(), positions[is_candidate].tolist())


def _encode_word_ids(texts: pa.Array) -> RaggedArray:
    """Dictionary-encode each text's words, so IDs are equal if and only if the words are."""
    words = pc.ascii_split_whitespace(texts)
    word_ids = RaggedArray(
        words.values.dictionary_encode().indices.to_numpy(), words.offsets.to_numpy()
    )
    return word_ids.where(pc.binary_length(words.values).to_numpy() > 0)


@dataclass(frozen=True)
class Tiling:
    """Tiled search for runs of at least ``min_length`` words; ``core_words`` never affects results."""

    min_length: int = 12
    core_words: int = 4096

    def __post_init__(self):
        if min(self.min_length, self.core_words) < 1:
            raise ValueError("A run and a tile must each have at least one word.")

    def tiles(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``TILE_SCHEMA`` batches per octave from ``DOCUMENT_KEY_COLUMNS`` and ``text``."""
        for batch in batches:
            for chunk in chunk_by_size(
                pc.binary_length(batch["text"]).to_numpy(), _CHUNK_BYTES
            ):
                words = _encode_word_ids(batch["text"][chunk])
                for octave in range(int(words.sizes.max(initial=0) // 2).bit_length()):
                    yield self._tiles(
                        batch.select(list(DOCUMENT_KEY_COLUMNS))[chunk],
                        words,
                        1 << octave,
                    )

    def _tiles(
        self, keys: pa.RecordBatch, words: RaggedArray, min_period: int
    ) -> pa.RecordBatch:
        core_size = max(self.core_words, 8 * min_period)
        margin = max(self.min_length, 2 * min_period)
        counts = np.where(
            words.sizes >= margin,
            (words.sizes - min_period + core_size - 1) // core_size,
            0,
        )
        doc_idx = np.repeat(np.arange(len(counts)), counts)
        core_start = core_size * concat_ranges(0, counts)
        start = np.maximum(core_start - margin, 0)
        sizes = (
            np.minimum(
                core_start + core_size + margin + 2 * min_period, words.sizes[doc_idx]
            )
            - start
        )
        tile_words = RaggedArray.of_sizes(
            words.values[concat_ranges(words.offsets[doc_idx] + start, sizes)], sizes
        )
        position_columns = {
            "start": start,
            "core_start": core_start,
            "core_end": core_start + core_size,
        }
        key_columns = {name: keys[name].take(doc_idx) for name in DOCUMENT_KEY_COLUMNS}
        min_periods = np.full(len(doc_idx), min_period)
        return pa.record_batch(
            {
                **key_columns,
                "low": min_periods,
                **position_columns,
                "words": tile_words.to_arrow(),
            }
        )

    def fragments(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``FRAGMENT_SCHEMA`` batches of each run's matching span, clipped to the tile core."""
        for batch in batches:
            for min_period in batch["low"].unique().to_pylist():
                tiles = batch.filter(pc.equal(batch["low"], min_period))
                matches = np.array(
                    [
                        *self._matches(
                            RaggedArray.from_arrow(tiles["words"]), min_period
                        )
                    ],
                    np.int64,
                )
                tile_idx, period, *bounds = matches.reshape(-1, 4).T
                metadata = tiles.drop_columns("words").take(tile_idx)
                tile_start, *core_bounds = (
                    metadata[name].to_numpy() for name in metadata.column_names[-3:]
                )
                start, end = np.clip(bounds + tile_start, *core_bounds)
                columns = [
                    *metadata.select(list(DOCUMENT_KEY_COLUMNS)).columns,
                    period,
                    start,
                    end,
                ]
                if (start < end).any():
                    fragments = pa.record_batch(
                        columns, [*DOCUMENT_KEY_COLUMNS, "period", "start", "end"]
                    )
                    yield fragments.filter(start < end)

    def _matches(
        self, tiles: RaggedArray, min_period: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(tile index, period, start, end)`` for matching spans long enough to be a run."""
        spacing = max(min_period, (self.min_length + 1) // 2)
        for tile_idx, boundaries in groupby(
            _find_candidate_boundaries(tiles, min_period, spacing), itemgetter(0)
        ):
            words = tiles.values[
                tiles.offsets[tile_idx] : tiles.offsets[tile_idx + 1]
            ].tolist()
            spans_by_period = defaultdict(list)
            for _, boundary in boundaries:
                for period, start, end in _find_boundary_matches(
                    words, boundary, min_period, spacing
                ):
                    spans = spans_by_period[period]
                    if spans and start <= spans[-1][1]:
                        start = spans.pop()[0]
                    spans.append((start, end))
            for period, spans in spans_by_period.items():
                min_span_length = max(period, self.min_length - period)
                yield from (
                    (tile_idx, period, a, b)
                    for a, b in spans
                    if b - a >= min_span_length
                )
