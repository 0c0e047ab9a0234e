"""Detect benchmark items in documents, including copies with word-level edits.

1. Compute CGK keys for the items' windows and store them in an index table (see ``window_keys``).
2. Compute keys for the documents' windows in one pass over the corpus. This pass sees the benchmark
   only through a size-bounded Bloom filter, which prunes windows and keys that cannot collide.
3. Join on the keys. Each collision gives a candidate item and its start offset in the document.
4. Verify each candidate using the exact edit distance to the whole item.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    floor,
    greatest,
    inline,
    inline_outer,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    substring,
    when,
)

from shoalmark.cluster.scratch import stage
from shoalmark.cluster.tiles import get_shuffle_partitions
from shoalmark.llm.bloom import bloom_filter
from shoalmark.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    apply_text_udf,
    unwrap_documents,
)
from shoalmark.llm.edit_distance import find_closest_substring
from shoalmark.llm.window_keys import (
    INDEX_SCHEMA,
    CANDIDATES_TYPE,
    WindowKeys,
    allowed_edits,
    word_symbols,
)
from shoalmark.operators.joins import join_on, union_tables

_ITEM = "words binary, length int, allowed int"
_STRETCH = pa.struct(dict.fromkeys(("edits", "start", "end"), pa.int32()))
_STRETCHES = "array<struct<edits:int,start:int,end:int>>"
_MATCHES = "array<struct<item_id:long,edits:int,start:int,end:int>>"
_BYTES_PER_WORD = 4


def _describe_items(share: float, texts: pa.Array) -> pa.Array:
    words = word_symbols(texts)
    encoded = pa.array([row.tobytes() for row in words.rows()], pa.binary())
    sizes = (
        counts.astype(np.int32)
        for counts in (words.sizes, allowed_edits(words.sizes, share))
    )
    return pa.StructArray.from_arrays([encoded, *sizes], ["words", "length", "allowed"])


def _prepare_items(benchmark: DataFrame, share: float) -> DataFrame:
    """Return distinct items that have words, with surrogate key ``item`` and ``allowed`` edits."""
    items = benchmark.select(col("item_id").cast("long"), "text")
    items = items.repartition(
        get_shuffle_partitions(items), "item_id", "text"
    ).distinct()
    item_info = apply_text_udf(partial(_describe_items, share), _ITEM).alias("about")
    items = items.select(
        monotonically_increasing_id().alias("item"), "item_id", item_info
    )
    return stage(items.select("item", "item_id", "about.*")).filter(col("length") > 0)


def _candidates(suspects: DataFrame, index: DataFrame) -> DataFrame:
    """Return each item's ``first`` and ``last`` candidate start word, in item-length buckets."""
    keys = suspects.select(*DOCUMENT_KEY_COLUMNS, inline("keys"))
    min_start = col("first") - col("last_anchor")
    max_start = col("last") - col("first_anchor")
    return (
        join_on(keys, index.dropna(subset="first_anchor"), ["key"], "inner")
        .groupBy(*DOCUMENT_KEY_COLUMNS, "item", floor(min_start / col("length")))
        .agg(F.min(min_start).alias("first"), F.max(max_start).alias("last"))
        .select(*DOCUMENT_KEY_COLUMNS, "item", "first", "last")
    )


def _find_best_match(
    item: bytes, region: bytes, allowed: int
) -> list[tuple[int, int, int]]:
    start, misalignment = divmod(region.find(item), _BYTES_PER_WORD)
    if start >= 0 and not misalignment:
        return [(0, start, start + len(item) // _BYTES_PER_WORD)]
    pattern, text = (
        np.frombuffer(words, np.uint32).tolist() for words in (item, region)
    )
    best_match = find_closest_substring(pattern, text, allowed)
    return [best_match] if best_match else []


def _find_best_matches(
    items: pa.Array, regions: pa.Array, allowed: pa.Array
) -> pa.Array:
    matches = map(
        _find_best_match, items.to_pylist(), regions.to_pylist(), allowed.to_pylist()
    )
    return pa.array([*matches], pa.list_(_STRETCH))


def _verify_candidates(
    candidates: DataFrame, items: DataFrame, suspects: DataFrame
) -> DataFrame:
    """Verify candidates by edit distance and return ``matches`` for each document that has any."""
    texts = suspects.select(
        *DOCUMENT_KEY_COLUMNS, col("words").alias("text")
    ).dropDuplicates(DOCUMENT_KEY_COLUMNS)
    region_start = greatest(col("first") - col("allowed"), lit(0))
    region_length = col("last") + col("length") + col("allowed") - region_start
    region = substring(
        "text", _BYTES_PER_WORD * region_start + 1, _BYTES_PER_WORD * region_length
    )
    spans = arrow_udf(_find_best_matches, _STRETCHES)("words", region, "allowed")
    bounds = ((col("low") + col(name)).alias(name) for name in ("start", "end"))
    return (
        join_on(candidates, items, ["item"], "inner")
        .join(texts, list(DOCUMENT_KEY_COLUMNS))
        .select(
            *DOCUMENT_KEY_COLUMNS, "item_id", region_start.alias("low"), inline(spans)
        )
        .groupBy(*DOCUMENT_KEY_COLUMNS, "item_id")
        .agg(F.min(struct("item_id", "edits", *bounds)).alias("closest"))
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(sort_array(collect_list("closest")).alias("matches"))
    )


def _build_index(
    items: DataFrame, share: float, recall: float, filter_bytes: int
) -> tuple[DataFrame, Column]:
    """Return the item key index and a column of the candidate collisions in each ``text``."""
    (lengths,) = items.agg(collect_set("length")).first()
    windows = WindowKeys.for_items(lengths, share, recall)
    index = stage(
        items.repartition(get_shuffle_partitions(items)).mapInArrow(
            windows.index, INDEX_SCHEMA
        )
    )
    bloom = bloom_filter(index.select("key"), index.count(), filter_bytes)
    bloom_broadcast = items.sparkSession.sparkContext.broadcast(bloom)
    return index, apply_text_udf(
        lambda texts: windows.suspects(bloom_broadcast.value, texts), CANDIDATES_TYPE
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_share: float = 0.2,
    recall: float = 0.99,
    filter_bytes: int = 32 << 20,
    keep: Sequence[str] = ("*",),
) -> DataFrame:
    """Add ``contaminated`` and ``matches`` columns, given a benchmark of ``item_id`` and ``text``.

    Texts are compared word by word, ignoring case and punctuation. An item of any length matches a
    document span if the word-level edit distance (insertions, deletions and substitutions) from the
    whole item to the span is at most ``max_edit_share`` of the item's length. Each match contains
    the ``item_id``, ``edits``, and ``start`` and ``end`` word offsets of the item's closest
    occurrence. Ties are broken by earliest start, then by shortest span.

    There are no false positives, and exact copies are always found. Copies with the maximum allowed
    edits are found at a rate of at least ``recall``, whether the edits are scattered, contiguous or
    a truncation. The only broadcast is a Bloom filter of at most ``filter_bytes``, whose size does
    not affect the results.

    Documents and items with null text or no words match nothing, as does an empty benchmark. Empty
    input returns no rows. Very long texts are searched in full; verifying a very long item takes
    time quadratic in its length. Duplicate items count once, and an item without an id matches with
    a null id. Duplicate rows each get the result for their text. The input columns in ``keep`` are
    returned, and any with the same name as a result column is overwritten. They are staged during
    processing, so omit any that are not needed.
    """
    if not (0 <= max_edit_share < 0.5 and 0 < recall < 1):
        raise ValueError(
            "The edit share must be below a half, and the recall between 0 and 1."
        )
    items = _prepare_items(benchmark, max_edit_share)
    index, entries = _build_index(items, max_edit_share, recall, filter_bytes)
    scanned = docs.select(
        *document_key(), struct(*keep).alias("row"), inline_outer(entries)
    )
    # Store rows with no candidates in a separate column so that matching never reads or shuffles them.
    is_clean = col("words").isNull()
    row = col("row")
    split_columns = {"cleared": when(is_clean, row), "row": when(~is_clean, row)}
    scanned = stage(scanned.withColumns(split_columns))
    suspects = scanned.drop("cleared").filter(~is_clean)
    matches = _verify_candidates(_candidates(suspects, index), items, suspects)
    verified_docs = join_on(
        suspects.select(*DOCUMENT_KEY_COLUMNS, "row"),
        matches,
        DOCUMENT_KEY_COLUMNS,
        "left",
    )
    return unwrap_documents(
        union_tables(
            verified_docs, scanned.select(col("cleared").alias("row")).dropna()
        ),
        contaminated=col("matches").isNotNull(),
        matches=coalesce("matches", array().cast(_MATCHES)),
    )
