"""Compression-based language identification: the dictionary with the smallest output is chosen.

Each dictionary is a concatenation of passages in one language, which zstandard can back-reference.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    min_by,
    sqrt,
    tanh,
    xxhash64,
)

from shoalmark.cluster.tiles import hash_bucket
from shoalmark.llm.documents import apply_text_udf
from shoalmark.llm.words import normalise_texts

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang_pred string, saved long, margin double"
_PASSAGE_BYTES = 256

# Compress in independent blocks, since a long text would otherwise act as its own dictionary.
_BLOCK_BYTES = 2048

# Padding: zstandard stores barely compressible blocks raw, which would hide a short text's language.
_FILLER = b" " + bytes(64)


def _normalise_to_bytes(texts: pa.Array) -> list[bytes]:
    return normalise_texts(texts).cast(pa.binary()).to_pylist()


def _split_passages(texts: pa.Array) -> pa.Array:
    passages = [
        [
            text[start : start + _PASSAGE_BYTES]
            for start in range(0, len(text), _PASSAGE_BYTES)
        ]
        for text in _normalise_to_bytes(texts)
    ]
    return pa.array(passages, pa.list_(pa.binary()))


def train_dictionaries(
    labelled_docs: DataFrame,
    texts_per_language: int = 2000,
    dictionary_bytes: int = 512 << 10,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each ``lang``, ordered by descending document count.

    Samples up to ``texts_per_language`` distinct texts, then up to ``dictionary_bytes`` of passages
    from anywhere in them. Rows with no language or no letters are ignored, and duplicates are
    sampled once. Raises ``ValueError`` if there are more than ``max_languages`` languages.
    """
    valid_docs = (
        labelled_docs.select("lang", "text")
        .dropna()
        .filter(col("text").rlike(r"\p{L}"))
    )
    language_counts = labelled_docs.select("lang").dropna().groupBy("lang").count()
    languages = (
        language_counts.orderBy(desc("count"), "lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(languages) > max_languages:
        raise ValueError(f"The documents name more than {max_languages} languages.")

    # Both samples keep one row per hash bucket, so a language is never shuffled to a single task.
    valid_docs = valid_docs.withColumn("draw", xxhash64("text"))
    sampled_hashes = valid_docs.groupBy(
        "lang", hash_bucket(texts_per_language, "draw")
    ).agg(F.min("draw").alias("draw"))
    passages = (
        valid_docs.join(broadcast(sampled_hashes), ["lang", "draw"], "semi")
        .select(
            "lang",
            explode(apply_text_udf(_split_passages, "array<binary>")).alias("passage"),
        )
        .groupBy(
            "lang",
            hash_bucket(dictionary_bytes // _PASSAGE_BYTES, "passage").alias("slot"),
        )
        .agg(min_by("passage", xxhash64("passage")).alias("passage"))
    )
    passages_by_language = {row["lang"]: [] for row in languages}
    for language, _, passage in sorted(passages.collect()):
        passages_by_language[language].append(passage)
    return {
        language: b"".join(parts)
        for language, parts in passages_by_language.items()
        if parts
    }


@dataclass
class _CompressionClassifier:
    """Predicts the language whose dictionary compresses each text to the fewest bytes."""

    dictionaries: Mapping[str, bytes]
    level: int

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        """One compressor per language, padded to at least two with a no-dictionary baseline."""
        compressors = []
        for content in self.dictionaries.values():
            dictionary = zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            )
            # Use identical parameters: by default zstandard searches small dictionaries harder.
            params = zstandard.ZstdCompressionParameters.from_level(
                self.level,
                source_size=max(map(len, self.dictionaries.values())),
                min_match=4,
            )
            dictionary.precompute_compress(compression_params=params)
            compressors.append(zstandard.ZstdCompressor(dict_data=dictionary))
        return compressors + [zstandard.ZstdCompressor(self.level)] * (
            2 - len(compressors)
        )

    def _sizes(self, text: bytes) -> list[int]:
        starts = range(0, len(text), _BLOCK_BYTES)
        blocks = [
            b" " + text[start : start + _BLOCK_BYTES] + _FILLER for start in starts
        ]
        return [
            sum(len(compressor.compress(block)) for block in blocks)
            for compressor in self.compressors
        ]

    def __call__(self, texts: pa.Array) -> pa.Array:
        sizes = np.array([self._sizes(text) for text in _normalise_to_bytes(texts)])
        languages = np.array(list(self.dictionaries) or [UNDETERMINED], object)
        best_size = sizes[:, : len(languages)].min(axis=1)
        second_best_size = np.maximum(np.partition(sizes, 1, axis=1)[:, 1], 1)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predictions = np.where(
            has_letter,
            languages[sizes[:, : len(languages)].argmin(axis=1)],
            UNDETERMINED,
        )
        bytes_saved = np.where(has_letter, second_best_size - best_size, 0)
        columns = [
            pa.array(predictions, pa.string()),
            bytes_saved,
            bytes_saved / second_best_size,
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "saved", "margin"])


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.005,
    level: int = 5,
) -> DataFrame:
    """Predict each text's language, adding ``lang_pred``, ``score``, ``margin`` and ``rejected``.

    Case and punctuation are ignored. ``margin`` is the fraction of bytes the best dictionary saves
    over the second best. A text with a margin below ``min_margin`` is marked ``rejected`` but still
    gets a prediction. ``score`` is 0 for a tie and approaches 1 as more bytes are saved. Ties
    resolve to the language listed first.

    Null texts, texts with no letters, and all texts when ``dictionaries`` is empty are labelled
    'und', scored 0 and rejected. Long texts are compressed in blocks, without truncation. Rows are
    classified independently, so duplicates get the same result and empty input returns no rows.
    Input columns that share a name with an output column are overwritten; the rest are preserved.
    """
    prediction = apply_text_udf(
        _CompressionClassifier(dictionaries, level), _PREDICTION_SCHEMA
    )
    return docs.withColumns(
        {
            "lang_pred": prediction["lang_pred"],
            "score": tanh(prediction["saved"] * sqrt(prediction["margin"]) / 4),
            "margin": prediction["margin"],
            "rejected": (prediction["margin"] < min_margin)
            | (prediction["lang_pred"] == UNDETERMINED),
        }
    )
