"""Detect and collapse periodic runs: spans in which a text repeats one phrase consecutively.

Each document is exploded into overlapping tiles for each power-of-two range of periods, and tiles
are processed independently (see ``run_tiles``). The resulting fragments are shuffled by document
and period, then merged into runs. A text of n words takes O(n log n) time regardless of content.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    make_valid_utf8,
    octet_length,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from shoalmark.cluster.tiles import get_shuffle_partitions
from shoalmark.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    text_or_empty,
    unwrap_documents,
    wrap_documents,
)
from shoalmark.llm.run_tiles import FRAGMENT_SCHEMA, TILE_SCHEMA, Tiling
from shoalmark.operators.joins import join_on

_RUNS_TYPE = "array<struct<start:long,period:long,length:long>>"
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _find_run_fragments(
    docs: DataFrame, tiling: Tiling, max_local_bytes: int
) -> DataFrame:
    """Find the run fragments in each tile. Only the tiles of long texts are repartitioned first."""
    texts = docs.select(*document_key(), make_valid_utf8(text_or_empty()).alias("text"))
    is_long = octet_length("text") > max_local_bytes
    short_text_fragments = texts.filter(~is_long).mapInArrow(
        lambda batches: tiling.fragments(tiling.tiles(batches)), FRAGMENT_SCHEMA
    )
    long_text_fragments = (
        texts.filter(is_long)
        .mapInArrow(tiling.tiles, TILE_SCHEMA)
        .repartition(
            get_shuffle_partitions(docs),
            *DOCUMENT_KEY_COLUMNS,
            "low",
            "start",
            spark_partition_id(),
        )
        .mapInArrow(tiling.fragments, FRAGMENT_SCHEMA)
    )
    return short_text_fragments.union(long_text_fragments)


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge fragments into ``runs`` for each document that has any.

    Two runs with the same period are never adjacent, so a position where one fragment ends and
    another starts lies inside a single run. The remaining starts and ends pair up in sorted order.
    """
    starts = collect_set("start")
    ends = collect_set("end")
    run_bounds = (
        sort_array(array_except(*pair)) for pair in ((starts, ends), (ends, starts))
    )
    length = (col("end") - col("start") + col("period")).alias("length")
    return (
        fragments.groupBy(*DOCUMENT_KEY_COLUMNS, "period")
        .agg(arrays_zip(*run_bounds).alias("stretches"))
        .select(
            *DOCUMENT_KEY_COLUMNS, "period", inline("stretches").alias("start", "end")
        )
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(sort_array(collect_list(struct("start", "period", length))).alias("runs"))
    )


def _remove_repeats(text: str, runs: list[dict]) -> str:
    word_ends = [word.end() for word in _WORD.finditer(text)]
    repeat_spans = sorted(
        (run["start"] + run["period"], run["start"] + run["length"]) for run in runs
    )
    segments, offset = [], 0
    for start, end in repeat_spans:
        segments.append(text[offset : word_ends[start - 1]])
        offset = max(offset, word_ends[end - 1])
    return "".join([*segments, text[offset:]])


def _collapse_texts(texts: pa.Array, runs: pa.Array) -> pa.Array:
    rows = zip(texts.to_pylist(), runs.to_pylist())
    return pa.array(
        [text_runs and _remove_repeats(text, text_runs) for text, text_runs in rows],
        texts.type,
    )


def collapse_runs(
    docs: DataFrame, tiling: Tiling = Tiling(), max_local_bytes: int = 1 << 20
) -> DataFrame:
    """Add the periodic ``runs`` of each ``text``, and a ``collapsed_text`` with repeats removed.

    Words are split on ASCII whitespace and compared exactly. A run is a span of at least
    ``tiling.min_length`` words that contains its smallest ``period`` at least twice and cannot be
    extended in either direction. Runs include their ``length`` and are sorted by ``start`` (a
    zero-based word index), then by period; they may overlap and nest. Collapsing removes every word
    after the first period of any run, along with the whitespace before it.

    Null and empty texts have no runs and are unchanged. Long texts are searched in full for all
    periods, across multiple tasks if they exceed ``max_local_bytes``. Ids may be null or
    duplicated, and duplicate rows get the same result. Empty input returns no rows. Input columns
    that share a name with an output column are overwritten; the rest are preserved.
    """
    runs, text = col("runs"), col("row.text")
    text_with_runs = when(runs.isNotNull(), make_valid_utf8(text))
    return unwrap_documents(
        join_on(
            wrap_documents(docs),
            _merge_fragments(_find_run_fragments(docs, tiling, max_local_bytes)),
            DOCUMENT_KEY_COLUMNS,
            "left",
        ),
        runs=coalesce(runs, array().cast(_RUNS_TYPE)),
        collapsed_text=coalesce(
            arrow_udf(_collapse_texts, "string")(text_with_runs, runs), text
        ),
    )
