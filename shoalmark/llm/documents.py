"""Shared operator helpers for document keys, text UDFs and sampling labelled documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from shoalmark.llm.fitting import SparseRows
from shoalmark.llm.words import chunk_by_size, utf8_bytes

DOCUMENT_KEY_COLUMNS = ("id_order", "text_hash")

_NULL_ID_SENTINEL = 2**63 - 1
_OVERSAMPLE_MARGIN = 100

# Fixed working-memory overhead of every text, even an empty one, in equivalent bytes of text.
_OVERHEAD_PER_TEXT = 1024


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def document_key() -> list[Column]:
    """Return the key columns that identify and order documents, even with null or duplicate ids."""
    id_order = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL))
    return [
        id_order.alias(DOCUMENT_KEY_COLUMNS[0]),
        xxhash64(text_or_empty()).alias(DOCUMENT_KEY_COLUMNS[1]),
    ]


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Add the document key and nest the input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*document_key(), struct("*").alias("row"))


def unwrap_documents(df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``results``, overwriting columns with the same name."""
    row = col("row")
    for name, result in results.items():
        row = row.withField(name, result)
    return df.select(row.alias("row")).select("row.*")


def filter_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Deduplicate documents on ``DOCUMENT_KEY_COLUMNS`` and keep those present in ``keys``."""
    return unwrap_documents(
        wrap_documents(docs)
        .dropDuplicates(DOCUMENT_KEY_COLUMNS)
        .join(keys.select(*DOCUMENT_KEY_COLUMNS), list(DOCUMENT_KEY_COLUMNS), "semi")
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | None = None,
    portion_bytes: int = 1 << 20,
) -> Column:
    """Apply ``func`` as an Arrow UDF, passing it size-bounded chunks of whole texts."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes = utf8_bytes(texts).sizes + _OVERHEAD_PER_TEXT
            for chunk in chunk_by_size(sizes, portion_bytes):
                yield func(texts[chunk])
            pa.default_memory_pool().release_unused()

    text = text_or_empty() if text is None else text
    return arrow_udf(apply_in_chunks, return_type)(make_valid_utf8(text))


def cache_per_worker[T](
    spark: SparkSession, build: Callable[..., T], *data: object
) -> Callable[[], T]:
    """Return a getter that runs ``build(*data)`` once per Python worker and caches it across tasks."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(*broadcast.value["data"])
        return broadcast.value["built"]

    return get_or_build


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Deterministically sample up to ``size`` distinct rows by taking those with the lowest hashes.

    Rows whose hash is far above the expected cutoff are filtered out during the scan.
    """
    row_hash = xxhash64(*df.columns)
    (distinct_count,) = df.agg(approx_count_distinct(row_hash)).first()
    fraction = (2 * size + _OVERSAMPLE_MARGIN) / max(distinct_count, 1)
    return (
        df.filter(row_hash / 2.0**64 + 0.5 <= fraction)
        .distinct()
        .orderBy(row_hash)
        .limit(size)
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_column: str, size: int
) -> DataFrame:
    """Sample up to ``size`` (``text``, ``label``) pairs, with labels from ``labels[label_column]``.

    Null labels and labels of unknown documents are ignored. Duplicate texts count once, a text with
    conflicting labels yields one example per label, and an id with several texts uses the minimum.
    """
    valid_labels = labels.select("doc_id", col(label_column).alias("label")).dropna()
    valid_labels = valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    # Sample before joining to bound the broadcast size and avoid shuffling the texts.
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(bounded_sample(valid_labels, size)), "doc_id"
    )
    deduplicated = examples.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return deduplicated.select("text", "label").distinct()


def collect_examples(
    examples: DataFrame, features: Column
) -> tuple[SparseRows, np.ndarray]:
    """Collect the features and labels of ``sample_labelled_texts`` output in deterministic order."""
    sort_key = xxhash64("text", "label").alias("order")
    table = (
        examples.select(features.alias("features"), "label", sort_key)
        .toArrow()
        .sort_by("order")
    )
    return SparseRows.from_arrow(table["features"]), table["label"].to_numpy()
