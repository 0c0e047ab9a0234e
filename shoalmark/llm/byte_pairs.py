"""Byte-level BPE: encodes text as token ids and losslessly decodes the ids back to bytes.

A regex splits each text into pre-tokens, which are looked up in two tiers. A minimal perfect hash
resolves those that match a single token. The rest are stored as a linked list of bytes, and a heap
merges the lowest-ranked adjacent pair until no pair forms a token.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from shoalmark.llm.documents import apply_text_udf, cache_per_worker
from shoalmark.llm.perfect_hash import PerfectHash
from shoalmark.llm.pre_tokens import PreTokenizer
from shoalmark.llm.tokens import BYTE_LEVEL_SPLIT
from shoalmark.llm.words import RaggedArray, hash_spans, utf8_bytes

_REMEMBERED_MERGES = 1 << 20


@dataclass(frozen=True)
class BytePairVocabulary:
    """A BPE vocabulary: one base64 token and rank (its id) per line, and a pre-tokenizer regex."""

    rank_lines: str
    pattern: str = BYTE_LEVEL_SPLIT

    def ranks(self) -> dict[bytes, int]:
        """Parse the token-to-rank mapping. Every byte must be a token, and ranks must be unique."""
        lines = filter(None, map(str.split, self.rank_lines.splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte.")
        if len(set(ranks.values())) < len(ranks) or min(ranks.values()) < 0:
            raise ValueError(
                "Every token needs a rank of its own, and none may be negative."
            )
        return ranks


def merge_bytes(ranks: Mapping[bytes, int], piece: bytes) -> bytes:
    """Apply BPE merges to a pre-token and return packed 32-bit ids. Ties merge leftmost first.

    Segments are indexed by start offset. ``ends`` links each to the next, and is 0 once a segment
    has been merged into its predecessor. Pairs invalidated by a merge stay in the heap and are
    skipped when popped (lazy deletion).
    """
    size, get_rank = len(piece), ranks.get
    ends = [*range(1, size + 1), 0]
    previous = [*range(-1, size)]
    pair_starts = range(size - 1)
    heap = [
        (rank, i, i + 2)
        for i in pair_starts
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if middle and ends[middle] == end:
            ends[start], ends[middle], previous[end] = end, 0, start
            if start and (rank := get_rank(piece[previous[start] : end])) is not None:
                heappush(heap, (rank, previous[start], end))
            if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
                heappush(heap, (rank, start, ends[end]))
    return array(
        "i", [ranks[piece[start:end]] for start, end in enumerate(ends) if end]
    ).tobytes()


class _MergeCache(dict[bytes, bytes]):
    """A cache of packed token ids keyed by pre-token, cleared entirely when full.

    LRU eviction would double the memory usage and slow down every lookup.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = ranks

    def __missing__(self, piece: bytes) -> bytes:
        if len(self) >= _REMEMBERED_MERGES:
            self.clear()
        ids = self[piece] = merge_bytes(self.ranks, piece)
        return ids


def _hash_pieces(pieces: pa.Array) -> np.ndarray:
    data, offsets = utf8_bytes(pieces.view(pa.large_string()))
    return hash_spans(data, offsets[:-1], offsets[1:])


class Codec:
    """A batch BPE encoder and decoder with a bounded cache of merged pre-tokens."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str):
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        hashes = _hash_pieces(self.tokens.drop_null())
        self.perfect_hash = PerfectHash(hashes)
        self.id_in_slot = np.zeros(len(ranks), np.int32)
        self.id_in_slot[self.perfect_hash.slots(hashes)] = sorted(id_to_token)
        self.merges = _MergeCache(ranks)
        self.split = PreTokenizer(pattern)

    def _ids(self, pieces: pa.Array) -> RaggedArray:
        """Return each pre-token's ids, verifying hash lookups with a full byte comparison."""
        candidate_ids = self.id_in_slot[self.perfect_hash.slots(_hash_pieces(pieces))]
        is_miss = np.asarray(pc.not_equal(self.tokens.take(candidate_ids), pieces))
        merged_ids = [*map(self.merges.__getitem__, np.asarray(pieces.filter(is_miss)))]
        sizes = np.ones(len(pieces), np.int64)
        sizes[is_miss] = (
            np.fromiter(map(len, merged_ids), np.int64) // candidate_ids.itemsize
        )
        ids = np.repeat(candidate_ids, sizes)
        ids[np.repeat(is_miss, sizes)] = np.frombuffer(b"".join(merged_ids), np.int32)
        return RaggedArray.of_sizes(ids, sizes)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of ids, looking up each distinct pre-token once per batch."""
        pieces = pa.array(
            [*map(self.split, texts.to_pylist())], pa.list_(pa.large_binary())
        )
        dict_encoded = pieces.values.dictionary_encode()
        ids = self._ids(dict_encoded.dictionary).take(dict_encoded.indices.to_numpy())
        return RaggedArray(
            ids.values, ids.offsets[pieces.offsets.to_numpy()]
        ).to_arrow()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it contains a null or unknown id."""
        ids = pc.list_flatten(id_lists)
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        is_in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.tokens)))
        tokens = RaggedArray.of_sizes(
            self.tokens.take(pc.if_else(is_in_range, ids, None)), sizes
        )
        return pc.binary_join(tokens.to_arrow(), pa.scalar(b"", self.tokens.type)).cast(
            pa.binary()
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Encode and decode each text, returning a struct of ``ids`` and ``decoded`` bytes."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])


def _make_codec_getter(
    df: DataFrame, vocabulary: BytePairVocabulary
) -> Callable[[], Codec]:
    if regex.compile(vocabulary.pattern).groups:
        raise ValueError("The pattern of pre-tokens must not have capturing groups.")
    return cache_per_worker(
        df.sparkSession, Codec, vocabulary.ranks(), vocabulary.pattern
    )


def encode_texts(
    docs: DataFrame, vocabulary: BytePairVocabulary, round_trip: bool = False
) -> DataFrame:
    """Encode ``text`` into an ``ids`` column; with ``round_trip``, also add the ``decoded`` bytes.

    There are no special tokens, so their names are encoded as ordinary text. Null or empty text
    yields no ids. Long texts are not truncated, and a pre-token of n bytes takes O(n log n) time.
    Invalid UTF-8 bytes become replacement characters. Rows are encoded independently, so duplicate
    rows get the same ids and empty input produces no rows. Output columns overwrite input columns
    of the same name, and all other columns are preserved.
    """
    get_codec = _make_codec_getter(docs, vocabulary)
    if not round_trip:
        return docs.withColumn(
            "ids", apply_text_udf(lambda texts: get_codec().encode(texts), "array<int>")
        )
    result_struct = apply_text_udf(
        lambda texts: get_codec().round_trip(texts), "ids array<int>, decoded binary"
    )
    return docs.withColumns({name: result_struct[name] for name in ("ids", "decoded")})


def decode_ids(df: DataFrame, vocabulary: BytePairVocabulary) -> DataFrame:
    """Decode ``ids`` arrays of any length into a ``decoded`` column.

    The output is binary because a partial id sequence may end mid-character. A null or empty array
    yields empty bytes, and one with a null or out-of-vocabulary id yields null. Rows are decoded
    independently, and empty input produces no rows. An existing ``decoded`` column is overwritten.
    """
    get_codec = _make_codec_getter(df, vocabulary)

    def decode(id_lists: pa.Array) -> pa.Array:
        return get_codec().decode(id_lists)

    return df.withColumn("decoded", arrow_udf(decode, "binary")("ids"))
