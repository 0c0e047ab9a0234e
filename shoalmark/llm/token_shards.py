"""Write a corpus as token id matrices using best-fit decreasing sequence packing.

Document pieces are hash-partitioned by content into shards of bounded size. Within a shard, the
longest remaining piece is assigned to the sequence with the least free space that fits it (Ding et
al., "Fewer truncations improve language modeling", ICML 2024). Each matrix row is stored as one
Parquet row, and a task writes many shards to one file. A large corpus is written in batches
("waves"), each with its own shuffle and commit, so an interruption loses at most one wave.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections import defaultdict
from contextlib import nullcontext
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    struct,
    xxhash64,
)

from shoalmark.cluster import files
from shoalmark.cluster.scratch import stage, staged
from shoalmark.cluster.tiles import hash_bucket, get_shuffle_partitions
from shoalmark.llm.documents import DOCUMENT_KEY_COLUMNS, document_key, text_or_empty
from shoalmark.llm.tokens import Vocabulary, tokenize_into_pieces
from shoalmark.llm.words import RaggedArray, concat_ranges
from shoalmark.operators.joins import join_on

SEQUENCES = (
    "shard int, row int, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "doc_ids array<long>, pieces array<int>"
)

# Fixed per-row overhead in size estimates, counted even when the text is empty.
_ROW_BYTES = 64

# Duplicate rows are colocated unless they exceed this fraction of a shard; then they are salted.
_CROWDING_SHARE = 1 / 8


class CapacitySegmentTree:
    """A segment tree indexed by free space, for best-fit lookups in logarithmic time.

    A leaf stores its index if any sequence has that much free space. An internal node stores the
    maximum of its subtree.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.most = [0] * (2 * self.leaves)
        self.sequences = defaultdict(list)

    def _refresh(self, free_space: int) -> None:
        node = self.leaves + free_space
        self.most[node] = free_space if self.sequences[free_space] else 0
        while node := node // 2:
            self.most[node] = max(self.most[2 * node], self.most[2 * node + 1])

    def add(self, seq_id: int, free_space: int) -> None:
        self.sequences[free_space].append(seq_id)
        self._refresh(free_space)

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length``; return its id and free space, or None."""
        if self.most[1] < length:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.most[2 * node] < length)
        free_space = node - self.leaves
        seq_id = self.sequences[free_space].pop()
        self._refresh(free_space)
        return seq_id, free_space


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence id and offset. Equal-length pieces are placed in input order."""
    tree = CapacitySegmentTree(capacity)
    num_sequences = 0
    seq_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    for piece_idx in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece_idx])
        seq_id, free_space = tree.take(length) or (num_sequences, capacity)
        num_sequences = max(num_sequences, seq_id + 1)
        seq_ids[piece_idx], offsets[piece_idx] = seq_id, capacity - free_space
        tree.add(seq_id, free_space - length)
    return seq_ids, offsets


def _to_binary_rows(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def as_matrix(rows: pa.ChunkedArray, dtype: str | np.dtype) -> np.ndarray:
    """Decode a non-empty ``input_ids`` or ``position_ids`` column into a matrix for training."""
    return np.frombuffer(b"".join(rows.to_pylist()), dtype).reshape(len(rows), -1)


def position_type(capacity: int) -> str:
    """Return the storage dtype for ``position_ids``."""
    return "<u2" if capacity <= 2**16 else "<u4"


def _pack_shard(pieces: pa.Table, capacity: int, id_type: str, pad_id: int) -> pa.Table:
    pieces = pieces.sort_by(
        [(name, "ascending") for name in ("doc_id", "piece", "ids")]
    )
    lengths = pieces["length"].to_numpy()
    seq_ids, offsets = best_fit_decreasing(lengths, capacity)
    segment_counts = np.bincount(seq_ids)
    input_ids = np.full((len(segment_counts), capacity), pad_id, id_type)
    position_ids = np.zeros(input_ids.shape, position_type(capacity))
    for row, offset, length, piece in zip(seq_ids, offsets, lengths, pieces["ids"]):
        input_ids[row, offset : offset + length] = np.frombuffer(
            piece.as_buffer(), id_type
        )
        position_ids[row, offset : offset + length] = np.arange(length)

    order = np.lexsort([offsets, seq_ids])
    cu_seqlens = RaggedArray.of_sizes(
        np.zeros(len(order) + len(segment_counts), np.int32), segment_counts + 1
    )
    cu_seqlens.values[concat_ranges(cu_seqlens.offsets[:-1] + 1, segment_counts)] = (
        offsets + lengths
    )[order]
    lineage_columns = {
        output_name: RaggedArray.of_sizes(
            pieces[name].take(order).combine_chunks(), segment_counts
        ).to_arrow()
        for name, output_name in (("doc_id", "doc_ids"), ("piece", "pieces"))
    }
    return pa.table(
        {
            "shard": pieces["shard"][: len(segment_counts)],
            "row": np.arange(len(segment_counts), dtype=np.int32),
            "input_ids": _to_binary_rows(input_ids),
            "position_ids": _to_binary_rows(position_ids),
            "cu_seqlens": cu_seqlens.to_arrow(),
            **lineage_columns,
        }
    )


class _Corpus(NamedTuple):
    """Corpus rows (``doc_id``, ``text``, ``copy``) with their estimated byte size and digest."""

    rows: DataFrame
    size: int
    digest: str


def _number_copies(
    rows: DataFrame, skewed_keys: DataFrame, shard_text_bytes: int
) -> DataFrame:
    """Deduplicate the skewed rows, then explode each into ``copies`` numbered rows."""
    copies_per_batch = ceil(shard_text_bytes / col("bytes"))
    last_copy = least(col("first") + copies_per_batch, "copies") - 1
    return (
        join_on(rows, skewed_keys, DOCUMENT_KEY_COLUMNS, "inner")
        .dropDuplicates(DOCUMENT_KEY_COLUMNS)
        .withColumn(
            "first", explode(sequence(lit(0), col("copies") - 1, copies_per_batch))
        )
        .repartition(get_shuffle_partitions(rows), *DOCUMENT_KEY_COLUMNS, "first")
        .select("doc_id", "text", explode(sequence("first", last_copy)).alias("copy"))
    )


def _measure_corpus(docs: DataFrame, shard_text_bytes: int) -> _Corpus:
    """Compute the corpus size and digest, and salt duplicate rows that would skew a shard."""
    rows = docs.select(
        *document_key(), col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    row_bytes = (octet_length("text") + _ROW_BYTES).alias("bytes")
    group_bytes = col("copies") * col("bytes")
    is_skewed = (col("copies") > 1) & (group_bytes > _CROWDING_SHARE * shard_text_bytes)
    with staged(
        rows.groupBy(*DOCUMENT_KEY_COLUMNS, row_bytes).agg(count("*").alias("copies"))
    ) as key_counts:
        digest = bit_xor(xxhash64(*key_counts.columns))
        total_bytes, digest, has_skew = key_counts.agg(
            F.sum(group_bytes), digest, bool_or(is_skewed)
        ).first()
        skewed_keys = stage(key_counts.filter(is_skewed)) if has_skew else None
    unsalted_columns = ("doc_id", "text", lit(0).cast("long").alias("copy"))
    if skewed_keys is None:
        rows = rows.select(*unsalted_columns)
    else:
        salted_rows = _number_copies(rows, skewed_keys, shard_text_bytes)
        rows = (
            join_on(rows, skewed_keys, DOCUMENT_KEY_COLUMNS, "anti")
            .select(*unsalted_columns)
            .union(salted_rows)
        )
    return _Corpus(rows, total_bytes or 1, str(digest))


def _packed(
    rows: DataFrame, vocabulary: Vocabulary, capacity: int, shards: range
) -> DataFrame:
    num_partitions = min(len(shards), get_shuffle_partitions(rows))
    id_type = vocabulary.id_type
    pad_id = vocabulary.end_id
    keyed_docs = rows.select(struct("doc_id", "copy").alias("doc_id"), "text")
    return (
        tokenize_into_pieces(keyed_docs, vocabulary, capacity)
        .withColumn(
            "shard", shards.start + hash_bucket(len(shards), "doc_id", "piece", "ids")
        )
        .withColumn("doc_id", col("doc_id.doc_id"))
        .repartitionById(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda pieces: _pack_shard(pieces, capacity, id_type, pad_id), SEQUENCES
        )
    )


def build_packed_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    shard_text_bytes: int = 8 << 20,
) -> DataFrame:
    """Pack documents into sequences of ``capacity`` token ids, keyed by ``shard`` and ``row``.

    ``input_ids`` is binary in the vocabulary's dtype, padded with the EOS id. ``position_ids``
    restarts at 0 for each segment and is 0 for padding. ``cu_seqlens`` holds the cumulative segment
    lengths, starting at 0. ``doc_ids`` and ``pieces`` identify the segments, so every document can
    be reconstructed. Each shard holds about ``shard_text_bytes`` of text. The output is
    deterministic regardless of input order and partitioning.

    Only documents longer than a sequence are split, and no tokens are dropped. Null or empty text
    yields only the EOS id, duplicate rows are each packed, and a null ``doc_id`` stays null. Other
    columns are ignored regardless of name, and empty input returns no rows.
    """
    corpus = _measure_corpus(docs, shard_text_bytes)
    shards = range(math.ceil(corpus.size / shard_text_bytes))
    return _packed(corpus.rows, vocabulary, capacity, shards)


def _write_or_validate_plan(
    spark: SparkSession, path: str, plan: dict[str, object]
) -> None:
    """Write the plan to a new path, or check that an existing path has the same plan."""
    plan_path = files.child(path, "_plan.json")
    expected_json = json.dumps(plan)
    existing_json = files.read_marker(spark, plan_path)
    # An empty plan file means a previous run was interrupted while writing it.
    if existing_json == "" or not files.exists(spark, path):
        files.write_marker(spark, plan_path, expected_json)
    elif existing_json != expected_json:
        raise FileExistsError(
            f"{path} already exists, and is not of these documents and settings."
        )


def write_token_shards(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    path: str,
    shard_text_bytes: int = 8 << 20,
    wave_text_bytes: int = 1 << 40,
) -> DataFrame:
    """Write sequences in the ``build_packed_sequences`` format to ``path`` and read them back.

    Each wave covers about ``wave_text_bytes`` of text and has its own partition directory.
    Rerunning after an interruption writes only the incomplete waves and gives the same result as an
    uninterrupted run. Raises ``FileExistsError`` if the path holds anything else, such as shards
    from a different corpus.
    """
    spark = docs.sparkSession
    corpus = _measure_corpus(docs, shard_text_bytes)
    num_waves = math.ceil(corpus.size / wave_text_bytes)
    shards_per_wave = math.ceil(corpus.size / num_waves / shard_text_bytes)
    plan = {
        "documents": corpus.digest,
        "vocabulary": hashlib.sha256(repr(vocabulary).encode()).hexdigest(),
        "capacity": capacity,
        "shard_text_bytes": shard_text_bytes,
        "waves": num_waves,
    }
    _write_or_validate_plan(spark, path, plan)
    completed = set(files.list_completed_tables(spark, path))
    pending_waves = [
        wave for wave in range(num_waves) if f"wave={wave}" not in completed
    ]
    rows = corpus.rows.withColumn("wave", hash_bucket(num_waves, *corpus.rows.columns))
    rows = rows.filter(col("wave").isin(pending_waves))

    # If several waves are pending, stage the rows partitioned by wave to avoid repeated full scans.
    with (
        staged(rows, partition_by="wave")
        if len(pending_waves) > 1
        else nullcontext(rows)
    ) as pending_rows:
        for wave in pending_waves:
            shards = range(wave * shards_per_wave, (wave + 1) * shards_per_wave)
            (
                _packed(
                    pending_rows.filter(col("wave") == wave),
                    vocabulary,
                    capacity,
                    shards,
                )
                .write.mode("overwrite")
                .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
                # Matrix rows are unique, so dictionary encoding would only add overhead.
                .option("parquet.enable.dictionary", "false")
                .parquet(files.child(path, f"wave={wave}"), compression="zstd")
            )
    return spark.read.schema(SEQUENCES).parquet(path).drop("wave")
