"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass
from itertools import chain
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, octet_length, posexplode
from tokenizers import Tokenizer

from shoalmark.llm.documents import apply_text_udf
from shoalmark.llm.words import RaggedArray, hash_spans, concat_ranges, utf8_bytes

_REMEMBERED_WORDS = 1 << 20
_WORDS_PER_CALL = 128
_PORTION_BYTES = 2 << 20

# Lookup table of UTF-8 leading bytes that never start a whitespace character.
_IS_VISIBLE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

# The standard pre-tokenization pattern for byte-level BPE.
BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# A tokenizer is assumed to encode words independently if it does so on this text.
_PROBE = "It's the U.S., of course.\n\n  Él  a\tété là ; e.g., 3.14,  so... 世界 . ,x the end. "


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` definition, the EOS id that ends each document, and the token id dtype.

    With ``plain_text``, special token strings in a document are encoded as ordinary text. In that
    mode, a byte-level vocabulary can also supply ``tiktoken`` ``ranks`` for faster encoding.
    """

    definition: str
    end_id: int
    id_type: str = "<u4"
    plain_text: bool = False
    ranks: str | None = None

    def load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = self.plain_text
        tokenizer.post_processor = None
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def read_definition(name: str, folder: str | None = None) -> str:
    """Read a vocabulary file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class _TiktokenEncoder:
    """A byte-level ``tiktoken`` encoder whose token bytes concatenate to the input text."""

    def __init__(self, ranks: str):
        ids = {
            base64.b64decode(token): int(rank)
            for token, rank in map(str.split, ranks.splitlines())
        }
        self.sizes = np.bincount(list(ids.values()), list(map(len, ids))).astype(
            np.int64
        )
        self.encoding = tiktoken.Encoding(
            "ranked", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ids, special_tokens={}
        )

    def encode(self, runs: list[str], byte_offsets: np.ndarray) -> RaggedArray:
        """Encode consecutive runs of text and split the token ids into rows at ``byte_offsets``."""
        ids = np.fromiter(
            chain.from_iterable(map(self.encoding.encode_ordinary, runs)), np.uint32
        )
        return RaggedArray(
            ids, np.searchsorted(np.cumsum(self.sizes[ids]), byte_offsets, "right")
        )


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word boundaries; return the words and each text's offset into them."""
    data, offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[space_indices] = _IS_VISIBLE[data[space_indices + 1]]
    punct_indices = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    is_boundary[punct_indices] = _IS_LETTER[data[punct_indices - 1]]
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return _to_string_array(data, word_offsets), np.searchsorted(word_offsets, offsets)


class _WordCache:
    """A cache of token ids by word, backed by fixed-size buffers.

    Each word hashes to a slot that points to its entry. Lookups compare the full word, so a hash
    collision only causes a cache miss. Entry 0 is an empty sentinel that matches no word.
    """

    def __init__(self, size: int):
        self.slots = np.zeros(4 * size, np.int32)
        self.words = RaggedArray(
            np.zeros(12 * size, np.uint8), np.zeros(size + 1, np.int64)
        )
        self.ids = RaggedArray(
            np.zeros(5 * size, np.uint32), np.zeros(size + 1, np.int64)
        )
        self.count = 1

    def _slots_of(self, words: pa.Array) -> np.ndarray:
        data, offsets = utf8_bytes(words)
        return hash_spans(data, offsets[:-1], offsets[1:]) % len(self.slots)

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's entry index, or 0 on a cache miss."""
        entries = self.slots[self._slots_of(words)]
        cached_words = _to_string_array(
            self.words.values, self.words.offsets[: self.count + 1]
        )
        return entries * np.asarray(pc.equal(cached_words.take(entries), words))

    def add(self, words: pa.Array, ids: RaggedArray) -> None:
        """Cache the words if they fit; otherwise evict entries to free space for later calls."""
        new_count = self.count + len(words)
        for buffer, rows in ((self.words, utf8_bytes(words)), (self.ids, ids)):
            offsets = buffer.offsets[self.count] + rows.offsets
            if new_count >= len(buffer.offsets) or offsets[-1] > len(buffer.values):
                # Evict the newest entries, since frequent words tend to be cached first.
                self.count -= self.count // 8
                self.slots[self.slots >= self.count] = 0
                return
            buffer.values[offsets[0] : offsets[-1]] = rows.values
            buffer.offsets[self.count : new_count + 1] = offsets
        self.slots[self._slots_of(words)] = np.arange(self.count, new_count)
        self.count = new_count


class _Encoder:
    """An encoder that caches the token ids of each distinct word for a severalfold speedup.

    Per-word encoding gives the same ids only if the tokenizer pre-tokenizes on spaces and
    punctuation, as nearly all do. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.tokenizer = vocabulary.load()
        self.ranked = (
            vocabulary.ranks
            and vocabulary.plain_text
            and _TiktokenEncoder(vocabulary.ranks)
        )
        self.memory = _WordCache(_REMEMBERED_WORDS)
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([_PROBE, *(f"a {token} b" for token in added_tokens)])
        ids_per_word = self._one_by_one(_split_into_words(probe)[0])
        ids_per_text = self._one_by_one(probe)
        self.is_separable = np.array_equal(ids_per_word.values, ids_per_text.values)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        return self._by_word(texts) if self.is_separable else self._one_by_one(texts)

    def _one_by_one(self, texts: pa.Array) -> RaggedArray:
        encodings = (
            self.tokenizer.encode(t.as_py(), add_special_tokens=False) for t in texts
        )
        rows = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return RaggedArray.of_sizes(np.concatenate(rows), [len(row) for row in rows])

    def _in_runs(self, words: pa.Array) -> RaggedArray:
        """Encode each word, joining words at safe boundaries to reduce costly tokenizer calls."""
        data, offsets = utf8_bytes(words)
        continues_run = (data[offsets[:-1]] == ord(" ")) & (np.diff(offsets) > 1)
        continues_run &= _IS_VISIBLE[data.take(offsets[:-1] + 1, mode="clip")]
        continues_run[::_WORDS_PER_CALL] = False
        run_offsets = np.flatnonzero(np.append(~continues_run, True))
        runs = _to_string_array(data, offsets[run_offsets]).to_pylist()
        if self.ranked:
            return self.ranked.encode(runs, offsets)
        char_offsets = np.append(0, np.cumsum(pc.utf8_length(words).to_numpy()))
        ids, token_starts, token_counts = [], [], []
        for run in runs:
            encoding = self.tokenizer.encode(run, add_special_tokens=False)
            ids += encoding.ids
            token_starts += map(itemgetter(0), encoding.offsets)
            token_counts.append(len(encoding))
        absolute_starts = np.array(token_starts) + np.repeat(
            char_offsets[run_offsets[:-1]], token_counts
        )
        return RaggedArray(
            np.array(ids, np.uint32), np.searchsorted(absolute_starts, char_offsets)
        )

    def _by_word(self, texts: pa.Array) -> RaggedArray:
        words, text_offsets = _split_into_words(texts)
        dict_encoded = words.dictionary_encode()
        entries = self.memory.find(dict_encoded.dictionary)
        is_miss = entries == 0
        new_words = dict_encoded.dictionary.filter(is_miss)
        cached_ids = self.memory.ids.take(entries)
        new_ids = self._in_runs(new_words)
        self.memory.add(new_words, new_ids)
        sizes = np.append(cached_ids.sizes, new_ids.sizes)
        combined_ids = RaggedArray.of_sizes(
            np.append(cached_ids.values, new_ids.values), sizes
        )
        row_indices = np.where(
            is_miss, len(entries) + np.cumsum(is_miss) - 1, np.arange(len(entries))
        )
        ids_per_word = combined_ids.take(row_indices[dict_encoded.indices.to_numpy()])
        return RaggedArray(ids_per_word.values, ids_per_word.offsets[text_offsets])


def _split_into_pieces(
    ids: RaggedArray, vocabulary: Vocabulary, capacity: int
) -> pa.Array:
    """Append the EOS id to each document and split it into a list of binary pieces."""
    values = np.insert(ids.values, ids.offsets[1:], vocabulary.end_id).astype(
        vocabulary.id_type
    )
    piece_counts = ids.sizes // capacity + 1
    doc_starts = ids.offsets[:-1] + np.arange(len(piece_counts))
    offsets = np.append(
        np.repeat(doc_starts, piece_counts) + capacity * concat_ranges(0, piece_counts),
        len(values),
    )
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return RaggedArray.of_sizes(pieces.cast(pa.binary()), piece_counts).to_arrow()


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize each document, append the EOS id, and split into pieces of at most ``capacity`` ids.

    Each output row has ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in the
    document, its ``length``, and binary ``ids`` in the vocabulary's dtype. Only a document's last
    piece can be shorter than ``capacity``, and no tokens are dropped. Null or empty text yields
    only the EOS id. Rows are encoded independently: duplicate rows yield duplicate pieces, a null
    ``doc_id`` stays null, and empty input returns no rows. Other columns are ignored regardless of
    name.
    """
    id_type = np.dtype(vocabulary.id_type)
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    if (
        max(vocabulary.end_id, vocabulary.load().get_vocab_size() - 1)
        > np.iinfo(id_type).max
    ):
        raise ValueError(f"The ids of this vocabulary do not fit the type {id_type}.")

    # Python workers reuse their copy of a broadcast value across tasks, so the word cache persists.
    encoder_cache = docs.sparkSession.sparkContext.broadcast([])

    def encode(texts: pa.Array) -> pa.Array:
        if not encoder_cache.value:
            # Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            encoder_cache.value.append(_Encoder(vocabulary))
        return _split_into_pieces(
            encoder_cache.value[0].encode(texts), vocabulary, capacity
        )

    pieces = apply_text_udf(encode, "array<binary>", portion_bytes=_PORTION_BYTES)
    return docs.select("doc_id", posexplode(pieces).alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (octet_length("ids") / id_type.itemsize).cast("long").alias("length"),
        "ids",
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace ``ids`` with an ``ids_crc32`` checksum, for when only the piece layout is needed."""
    return pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
