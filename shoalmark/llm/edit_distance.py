"""Exact edit distance between a pattern and the closest substring of a text.

Columns of the DP matrix are stored as bit vectors of positive and negative deltas (Myers, "A fast
bit-vector algorithm for approximate string matching based on dynamic programming", JACM 1999).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, batched

# Longer patterns are processed in blocks of this many symbols to bound memory usage.
_STRIP = 4096


def _compute_edit_distances(
    pattern: Sequence[int], text: Sequence[int], from_start: bool
) -> list[int]:
    """Return, for each text position, the pattern's minimum distance to a substring ending there."""
    deltas = [int(from_start)] * len(text)
    for block in batched(pattern, _STRIP):
        match_masks = dict.fromkeys(block, 0)
        for i, symbol in enumerate(block):
            match_masks[symbol] |= 1 << i
        last_bit = len(block) - 1
        block_mask = (1 << len(block)) - 1
        vert_pos, vert_neg = block_mask, 0
        for i, (symbol, carry) in enumerate(zip(text, deltas)):
            diag_zero = match_masks.get(symbol, 0) | vert_neg | (carry < 0)
            diag_zero |= ((diag_zero & vert_pos) + vert_pos) ^ vert_pos
            horiz_pos = vert_neg | ~(diag_zero | vert_pos)
            horiz_neg = vert_pos & diag_zero
            deltas[i] = (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
            horiz_pos = horiz_pos << 1 | (carry > 0)
            horiz_neg = horiz_neg << 1 | (carry < 0)
            vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & block_mask
            vert_neg = horiz_pos & diag_zero & block_mask
    return list(accumulate(deltas, initial=len(pattern)))


def find_closest_substring(
    pattern: Sequence[int], text: Sequence[int], limit: int
) -> tuple[int, int, int] | None:
    """Return (edits, start, end) of the closest substring, or None if it exceeds ``limit`` edits.

    Ties are broken by earliest start, then by shortest length.
    """
    distances_by_start = _compute_edit_distances(
        pattern[::-1], text[::-1], from_start=False
    )[::-1]
    edits = min(distances_by_start)
    if edits > limit:
        return None
    start = distances_by_start.index(edits)
    distances_by_length = _compute_edit_distances(
        pattern, text[start : start + len(pattern) + edits], from_start=True
    )
    return edits, start, start + distances_by_length.index(edits)
