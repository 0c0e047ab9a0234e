"""A size-bounded blocked Bloom filter: false positives are possible, false negatives are not."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, shiftright

# Each 6-bit group in a hash's low bits sets one bit in a block. The higher bits select the block.
_BIT_OFFSETS = (0, 6, 12, 18)
_CELL_SHIFT = 24


def bloom_filter(hashes: DataFrame, count: int, max_bytes: int) -> np.ndarray:
    """Build a Bloom filter from a single-column DataFrame of up to ``count`` well-mixed hashes.

    Returns about one 64-bit block per hash, capped at ``max_bytes``. Beyond the cap, the false
    positive rate increases.
    """
    num_blocks = 1 << min(count.bit_length(), max(max_bytes // 8, 1).bit_length() - 1)
    (hash_col,) = hashes.columns
    bit_masks = (
        expr(f"shiftleft(1L, int(shiftright({hash_col}, {offset}) & 63))")
        for offset in _BIT_OFFSETS
    )
    block_index = (
        shiftright(hash_col, _CELL_SHIFT).bitwiseAND(num_blocks - 1).cast("int")
    )
    nonzero_blocks = (
        hashes.groupBy(block_index)
        .agg(bit_or(reduce(Column.bitwiseOR, bit_masks)))
        .toArrow()
    )
    blocks = np.zeros(num_blocks, np.int64)
    blocks[nonzero_blocks[0].to_numpy()] = nonzero_blocks[1].to_numpy()
    return blocks


def find_possible_members(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the filter."""
    hashes = hashes.view(np.int64)
    probed_blocks = blocks.take(hashes >> _CELL_SHIFT & len(blocks) - 1)
    indices = np.flatnonzero(probed_blocks >> (hashes & 63) & 1 != 0)
    for offset in _BIT_OFFSETS[1:]:
        indices = indices[
            probed_blocks[indices] >> (hashes[indices] >> offset & 63) & 1 != 0
        ]
    return indices
