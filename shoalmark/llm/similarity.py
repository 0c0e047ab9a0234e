"""Near-duplicate criteria and per-task matching over bounded batches of texts."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shoalmark.llm.setsketch import (
    REGISTERS,
    band_keys,
    band_width,
    estimate_jaccard,
    sketch,
)
from shoalmark.llm.words import (
    RaggedArray,
    distinct,
    hash_ngrams,
    hash_words,
    concat_ranges,
)
from shoalmark.models.arrays import from_matrix

SUMMARY_SCHEMA = "n_shingles long, digest binary, buckets array<long>"
EDGE_SCHEMA = "a long, b long"

# Skip exact verification when the estimate is over this many standard errors below the threshold.
_STANDARD_ERRORS = 6


def _to_edge_table(nodes: pa.ChunkedArray, pairs: list[tuple[int, int]]) -> pa.Table:
    endpoints = nodes.to_numpy()[np.array(pairs, np.intp).reshape(-1, 2)]
    return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria and block limits for near-duplicate detection.

    Documents match when the Jaccard similarity of their ``width``-word shingles is at least
    ``threshold``. LSH misses a pair exactly at the threshold with probability at most
    ``miss_rate``, and more similar pairs far less often. A block holds about ``block_size`` texts
    totalling ``block_bytes``, or ``block_tokens`` for oversized buckets. These three limits bound
    task size and do not affect the resulting clusters.
    """

    threshold: float = 0.8
    width: int = 5
    miss_rate: float = 1e-5
    block_size: int = 256
    block_bytes: int = 4 << 20
    block_tokens: int = 1 << 16

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and self.width >= 1):
            raise ValueError(
                "The threshold must lie in (0, 1], and a shingle needs a word."
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so floating-point rounding cannot affect a match."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def _sets(self, texts: pa.Array) -> RaggedArray:
        words = hash_words(pc.ascii_lower(texts))
        return distinct(hash_ngrams(words, self.width, keep_short=True))

    def _bands(self, registers: np.ndarray) -> np.ndarray:
        return band_keys(registers, band_width(self.threshold, self.miss_rate))

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return the distinct shingle hashes of each text."""
        sets = self._sets(texts)
        return RaggedArray(sets.values.view(np.int64), sets.offsets).to_arrow()

    def summaries(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, shingle set digest and one LSH bucket per band."""
        sets = self._sets(texts)
        digests = pa.array(map(xxhash.xxh3_128_digest, sets.rows()), pa.binary())
        columns = [sets.sizes, digests, from_matrix(self._bands(sketch(sets)))]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "buckets"])

    def links(self, block: pa.Table) -> pa.Table:
        """Return a spanning forest of the block's verified near-duplicate pairs that share a band."""
        block = block.sort_by("node")
        sets = self._sets(block["text"].combine_chunks())
        shingles = sets.rows()
        sizes = sets.sizes
        registers = sketch(sets)
        bands = self._bands(registers)
        labels = np.arange(len(block))
        numerator, denominator = self.ratio
        standard_error = math.sqrt(self.threshold * (1 - self.threshold) / REGISTERS)
        min_estimate = self.threshold - _STANDARD_ERRORS * max(standard_error, 0.01)

        edges = []
        for current, current_set in enumerate(shingles):
            candidates = np.flatnonzero((bands[:current] == bands[current]).any(axis=1))
            if not len(candidates):
                continue
            estimates = estimate_jaccard(
                registers[current],
                len(current_set),
                registers[candidates],
                sizes[candidates],
            )
            for candidate in candidates[estimates >= min_estimate].tolist():
                if labels[candidate] == labels[current]:
                    continue
                candidate_set = shingles[candidate]
                overlap = int(
                    np.sum(
                        current_set.take(
                            current_set.searchsorted(candidate_set), mode="clip"
                        )
                        == candidate_set
                    )
                )
                if denominator * overlap >= numerator * (
                    len(current_set) + len(candidate_set) - overlap
                ):
                    edges.append((candidate, current))
                    labels[labels == labels[current]] = labels[candidate]
        return _to_edge_table(block["node"], edges)

    def links_by_tokens(self, tile: pa.Table) -> pa.Table:
        """Return enough edges to connect a tile's similar nodes that have different ``label`` values.

        The intersection size of two such nodes equals the total weight of their shared ``tokens``.
        Each node computes it against preceding nodes using an inverted index. The largest component
        is sorted first so that its nodes can skip the lookup.
        """
        _, labels, component_sizes = np.unique(
            tile["label"], return_inverse=True, return_counts=True
        )
        order = np.lexsort([tile["node"], labels, -component_sizes[labels]])
        tile, labels = tile.take(order), labels[order]
        tokens = RaggedArray.from_arrow(tile["tokens"])
        bounds = RaggedArray.from_arrow(tile["bounds"])
        weights = np.delete(np.diff(bounds.values), bounds.offsets[1:-1] - 1)
        token_order = np.argsort(tokens.values, kind="stable")
        postings = tokens.owners[token_order]
        posting_starts = tokens.values[token_order].searchsorted(tokens.values)
        preceding_counts = np.argsort(token_order) - posting_starts
        sizes = tile["n_shingles"].to_numpy()
        numerator, denominator = self.ratio

        edges = []
        for current in range(component_sizes.max(), len(tile)):
            token_slice = slice(*tokens.offsets[current : current + 2])
            candidates = postings[
                concat_ranges(
                    posting_starts[token_slice], preceding_counts[token_slice]
                )
            ]
            overlaps = np.bincount(
                candidates,
                np.repeat(weights[token_slice], preceding_counts[token_slice]),
                current,
            )
            union_sizes = sizes[:current] + sizes[current] - overlaps
            matches = np.flatnonzero(denominator * overlaps >= numerator * union_sizes)
            while len(matches := matches[labels[matches] != labels[current]]):
                edges.append((matches[0], current))
                labels[labels == labels[current]] = labels[matches[0]]
        return _to_edge_table(tile["node"], edges)
