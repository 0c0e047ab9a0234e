"""Moving numeric columns between Arrow and numpy inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long lists as a matrix with a row per list."""
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a column of lists."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def replace_columns(table: pa.Table, **columns) -> pa.Table:
    """The table with new values for some of its columns, and the same schema."""
    values = {name: columns.get(name, table[name]) for name in table.column_names}
    return pa.table(values, schema=table.schema)
