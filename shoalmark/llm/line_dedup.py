"""Deduplicate passages across a corpus using sliding windows of lines.

Duplicate detection shuffles only hashes. Texts are shuffled once, to join with the spans to remove.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    greatest,
    inline,
    lit,
    rank,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from shoalmark.functions.hashing import FINGERPRINT, fingerprint
from shoalmark.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    unwrap_documents,
    wrap_documents,
)
from shoalmark.operators.joins import join_on

_PADDING = " \t\r\x0b\x0c"
_SPANS_TYPE = "array<struct<first_line:int,last_line:int>>"


def _span(first: Column, last: Column) -> Column:
    return struct(first.alias("first_line"), last.alias("last_line"))


def _build_line_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return the fingerprint and ``span`` of every ``window_size`` consecutive non-blank lines."""
    numbered_lines = transform(
        split("text", "\n"),
        lambda line, line_number: struct(
            line_number.alias("number"), btrim(line, lit(_PADDING)).alias("content")
        ),
    )
    lines = F.filter(numbered_lines, lambda line: line["content"] != "")
    n_windows = greatest(size("lines") - window_size + 1, lit(0))
    line_columns = [f"line_{i}" for i in range(window_size)]
    shifted = [
        F.slice("lines", i + 1, n_windows).alias(name)
        for i, name in enumerate(line_columns)
    ]
    return (
        docs.select(*document_key(), lines.alias("lines"))
        .select(*DOCUMENT_KEY_COLUMNS, inline(arrays_zip(*shifted)))
        .withColumn(
            "span",
            _span(col(line_columns[0])["number"], col(line_columns[-1])["number"]),
        )
        .withColumns({name: col(name)["content"] for name in line_columns})
        .select(*DOCUMENT_KEY_COLUMNS, "span", *fingerprint(line_columns))
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return every occurrence of each window except the first.

    A window may occur in most documents. To avoid skew, occurrences are first ranked within their
    input partition, and only the first from each partition has its ``origin`` set to null and is
    ranked globally.
    """
    window_spec = Window.partitionBy(*FINGERPRINT, "origin").orderBy(
        *DOCUMENT_KEY_COLUMNS, "span"
    )
    origin_unless_first = when(row_number().over(window_spec) > 1, col("origin"))
    return (
        windows.withColumn("origin", spark_partition_id())
        .withColumns({"rank": rank().over(window_spec), "origin": origin_unless_first})
        .withColumn("rank", greatest("rank", rank().over(window_spec)))
        .filter(col("rank") > 1)
        .select(*DOCUMENT_KEY_COLUMNS, "span")
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted."""

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(right["first_line"] > left["last_line"] + 1, lit(True))

    start_spans = F.filter(
        spans, lambda span, index: has_gap(get(spans, index - 1), span)
    )
    end_spans = F.filter(
        spans, lambda span, index: has_gap(span, get(spans, index + 1))
    )
    return zip_with(start_spans["first_line"], end_spans["last_line"], _span)


def _lines_outside_spans(lines: Column, spans: Column) -> Column:
    """Return the lines not covered by any span."""
    starts = array_prepend(transform(spans, lambda span: span["last_line"] + 1), 0)
    ends = array_append(spans["first_line"], size(lines))
    gaps = zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return flatten(gaps)


def remove_repeated_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove from each ``text`` the lines of every window that occurred earlier in the corpus.

    A window is ``window_size`` consecutive lines, each trimmed of whitespace for comparison. Blank
    lines are skipped, and are removed only when inside a removed window. "Earlier" means in a
    document with a smaller id, or at a lower line number in the same one. Adds ``removed_spans``
    (the zero-based first and last line of each removed range) and ``removed_lines``.

    Every row is returned. Null texts, empty texts and texts shorter than a window are unchanged,
    and a text with all its lines removed becomes empty. Documents that share an id are ordered by
    text hash. Rows with the same id and text count as one document and get the same result. Long
    texts are processed in full, and empty input returns no rows. Input columns that share a name
    with the two added columns are overwritten; the rest are preserved.
    """
    if window_size < 1:
        raise ValueError("A window needs at least one line.")
    duplicate_spans = (
        _find_duplicate_windows(_build_line_windows(docs, window_size))
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(sort_array(collect_set("span")).alias("spans"))
        .withColumn("spans", _merge_spans(col("spans")))
    )
    text = col("row.text")
    spans = col("spans")
    lines = col("lines")
    docs_with_spans = (
        join_on(wrap_documents(docs), duplicate_spans, DOCUMENT_KEY_COLUMNS, "left")
        .withColumn("lines", when(spans.isNotNull(), split(text, "\n")))
        .withColumn("remaining", _lines_outside_spans(lines, spans))
    )
    return unwrap_documents(
        docs_with_spans,
        text=when(spans.isNull(), text).otherwise(array_join("remaining", "\n")),
        removed_spans=coalesce(spans, array().cast(_SPANS_TYPE)),
        removed_lines=when(spans.isNull(), 0).otherwise(
            size(lines) - size("remaining")
        ),
    )
