"""Bin-pack pieces into as few sequences as possible, using a single plan for the whole corpus.

The plan depends only on the length histogram. It specifies where the n-th piece of each length
goes, so pieces only need a row number within their length.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, struct, to_json, when, xxhash64

from shoalmark.cluster.scratch import stage
from shoalmark.llm.configurations import plan_sequences
from shoalmark.llm.documents import unwrap_documents
from shoalmark.operators.ranking import with_row_numbers

_RUN_COLUMNS = (
    "length",
    "first_number",
    "last_number",
    "first_sequence",
    "first_offset",
    "copies",
)


def _plan_to_runs(plan: Counter) -> pa.Table:
    """Return the piece number range, first sequence and offset for each length in each pattern."""
    runs = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern, n_sequences in plan.items():
        offset = 0
        for length, copies in pattern:
            first = assigned_counts[length] + 1
            last = assigned_counts[length] + n_sequences * copies
            runs.append((length, first, last, sequence_id, offset, copies))
            assigned_counts[length] = last
            offset += length * copies
        sequence_id += n_sequences
    return pa.table(
        dict(
            zip(_RUN_COLUMNS, np.array(runs, np.int64).reshape(-1, len(_RUN_COLUMNS)).T)
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack pieces into sequences by ``length``, adding ``sequence_id`` and ``offset``.

    Sequences are numbered from 0, hold at most ``capacity`` tokens, and are filled without gaps.
    Every row gets its own position, including duplicates. Pieces of equal length are assigned in
    row hash order. Raises ``ValueError`` if a length is null, below 1 or above ``capacity``; nulls
    in other columns are preserved. Empty input returns no rows. Input columns that share a name
    with an output column are overwritten; the rest are preserved.
    """
    staged_pieces = stage(
        pieces.select(
            col("length").cast("long"),
            xxhash64(to_json(struct("*"))).alias("draw"),
            struct("*").alias("row"),
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in staged_pieces.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}.")
        histogram[length] = count

    # Safe to broadcast: the plan has a few patterns per possible length, regardless of input size.
    runs = broadcast(
        pieces.sparkSession.createDataFrame(_plan_to_runs(plan_sequences(histogram)))
    )
    assigned_pieces = (
        with_row_numbers(staged_pieces, ["length"], ["draw"], "number")
        .join(runs, "length")
        .filter(col("number").between(col("first_number"), col("last_number")))
    )
    return unwrap_documents(
        assigned_pieces,
        sequence_id=expr("first_sequence + (number - first_number) div copies"),
        offset=expr("first_offset + (number - first_number) % copies * length"),
    )
