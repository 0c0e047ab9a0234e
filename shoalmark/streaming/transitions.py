"""Streaming aggregations that emit a retraction of the old value along with each new value.

This changelog lets a summary be updated from deltas, without any table lookups. Each micro-batch
accesses only the state of its own keys, regardless of how much data has already been processed.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from operator import add

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    col,
    collect_list,
    inline,
    lit,
    struct,
    to_json,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

_MERGE_FUNCTIONS = {"sum": add, "max": max}
_PREAGGREGATION_CHUNK_BYTES = 4 * 2**20


def _get_batch_ids(rows: pa.Array) -> pa.Array:
    return pa.repeat(
        int(TaskContext.get().getLocalProperty("streaming.sql.batchId")), len(rows)
    )


def batch_id_column() -> Column:
    """Return a column with the current micro-batch ID, which Spark exposes only to tasks."""
    return arrow_udf(_get_batch_ids, "long")(lit(True))


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rechunk batches into tables of a few megabytes, regardless of row count or width."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        rows_per_slice = max(
            1, batch.num_rows * _PREAGGREGATION_CHUNK_BYTES // max(1, batch.nbytes)
        )
        for start in range(0, batch.num_rows, rows_per_slice):
            buffer.append(batch.slice(start, rows_per_slice))
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= _PREAGGREGATION_CHUNK_BYTES:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _preaggregate_batches(
    keys: Sequence[str],
    aggregates: Mapping[str, str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunk_batches(batches):
        aggregated = chunk.group_by(keys, use_threads=False).aggregate(
            list(aggregates.items())
        )
        aggregated = aggregated.select(
            [*keys, *(f"{name}_{func}" for name, func in aggregates.items())]
        )
        yield from aggregated.rename_columns(chunk.column_names).to_batches()


def aggregate_with_retractions(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, str],
    items: Sequence[str] = (),
) -> DataFrame:
    """Emit the old row (``sign`` -1) and new row (``sign`` 1) of each aggregate a batch changes.

    ``aggregates`` maps non-null columns to 'sum' or 'max'. Rows are grouped by ``keys`` and then
    by ``items``, whose cardinality per key must be low enough to fit in one state entry.
    Map-side pre-aggregation prevents a hot key from overloading a task. The result requires
    update output mode, and late rows are never dropped.
    """
    merge_funcs = [_MERGE_FUNCTIONS[func] for func in aggregates.values()]
    output_schema = rows.select(*keys, *aggregates, lit(1).alias("sign")).schema

    def update_state(
        key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        old_state = json.loads(state.get[0]) if state.exists else {}
        new_state = old_state.copy()
        for chunk in chunks:
            for item, *values in zip(
                *(chunk[name].tolist() for name in ("item", *aggregates))
            ):
                if item in new_state:
                    values = [
                        merge(*pair)
                        for merge, *pair in zip(merge_funcs, new_state[item], values)
                    ]
                new_state[item] = values
        changelog = [
            (*key, *values, sign)
            for sign, snapshot, other_snapshot in (
                (-1, old_state, new_state),
                (1, new_state, old_state),
            )
            for item, values in snapshot.items()
            if values != other_snapshot.get(item)
        ]
        if changelog:
            state.update((json.dumps(new_state),))
            yield pd.DataFrame(changelog, columns=output_schema.names)

    item_key = to_json(struct(*items)) if items else lit("")
    projected_df = rows.select(*keys, item_key.alias("item"), *aggregates)
    preaggregate = partial(_preaggregate_batches, [*keys, "item"], aggregates)
    grouped = projected_df.mapInArrow(
        preaggregate, projected_df.schema.toNullable()
    ).groupBy(*keys)
    return grouped.applyInPandasWithState(
        update_state,
        output_schema,
        "items string",
        "update",
        GroupStateTimeout.NoTimeout,
    )


def max_with_retractions(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Emit the old and new maximum of ``value_col``, like ``aggregate_with_retractions``.

    Intended for high-cardinality keys, where a Python call per key is too expensive. A native
    Spark aggregation collects candidate values from each batch, so the old maximum is the maximum
    over all batches but the latest. With map-side pre-aggregation, a key's state grows by at most
    one candidate for every few megabytes of input containing that key.
    """
    projected_df = rows.select(*keys, value_col)
    preaggregate = partial(_preaggregate_batches, list(keys), {value_col: "max"})
    candidates = col("offers")
    previous_candidates = F.filter(
        candidates, lambda candidate: candidate["batch"] < col("last")
    )
    old_max = array_max(previous_candidates[value_col])
    new_max = array_max(candidates[value_col])
    change_structs = (
        struct(max_value.alias(value_col), lit(sign).alias("sign"))
        for max_value, sign in ((old_max, -1), (new_max, 1))
    )
    return (
        projected_df.mapInArrow(preaggregate, projected_df.schema.toNullable())
        .withColumn("batch", batch_id_column())
        .groupBy(*keys)
        .agg(
            collect_list(struct("batch", value_col)).alias("offers"),
            F.max("batch").alias("last"),
        )
        .filter(~old_max.eqNullSafe(new_max))
        .select(*keys, inline(array(*change_structs)))
        .filter(col(value_col).isNotNull())
    )
