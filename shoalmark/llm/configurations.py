"""Plan sequence packing from a length histogram using the configuration LP.

A configuration is a multiset of lengths that fits in one sequence. The LP minimises the number of
configurations needed to cover the histogram (Gilmore and Gomory, 1961). It is solved by
multiplicative weights with a knapsack pricing step (Plotkin, Shmoys and Tardos, 1995), then rounded.
Time and memory depend only on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np

# Adjacent lengths are bucketed into this many size classes, with one LP constraint per class.
_SIZE_CLASSES = 64
_PRICING_STEPS = 2000
_LEARNING_RATE = 0.15
_MIN_STEP = 0.5


def _binary_split(total: int) -> Iterator[int]:
    """Yield powers of two and a remainder whose subset sums cover every integer up to ``total``."""
    part = 1
    while total > 0:
        yield min(part, total)
        total, part = total - part, 2 * part


def solve_bounded_knapsack(
    prices: np.ndarray, sizes: np.ndarray, max_counts: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the count per size, up to ``max_counts``, that maximises a sequence's total price."""
    best, choices = np.zeros(capacity + 1), []
    for size_index, size in enumerate(sizes.tolist()):
        for copies in _binary_split(min(int(max_counts[size_index]), capacity // size)):
            weight = copies * size
            candidate = best[:-weight] + copies * prices[size_index]
            choices.append((size_index, copies, weight, candidate > best[weight:]))
            np.maximum(best[weight:], candidate, out=best[weight:])
    counts = np.zeros(len(sizes), np.int64)
    remaining = capacity
    for size_index, copies, weight, improves in reversed(choices):
        if remaining >= weight and improves[remaining - weight]:
            counts[size_index] += copies
            remaining -= weight
    return counts


def solve_fractional_cover(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Counter:
    """Return the fractional usage of each configuration (counts per size) that meets all demands.

    Each step adds a small amount of the highest-priced configuration, then decays the price of each
    size exponentially in the fraction of its demand that the step covered.
    """
    step_fraction = len(sizes) / _PRICING_STEPS
    prices = sizes.astype(float)
    unmet = demands.astype(float)
    usage = Counter()
    while (max_counts := np.ceil(unmet - 1e-3)).max() > 0:
        counts = solve_bounded_knapsack(prices, sizes, max_counts, capacity)
        used = counts > 0
        step = max(_MIN_STEP, step_fraction * (demands[used] / counts[used]).min())
        step = min(step, (unmet[used] / counts[used]).min())
        usage[tuple(counts.tolist())] += step
        unmet -= step * counts
        prices *= np.exp(
            -_LEARNING_RATE * np.minimum(step * counts / (step_fraction * demands), 1)
        )
    return usage


def _longest_available_lengths(available: np.ndarray) -> np.ndarray:
    """Return the longest available length that fits each capacity, or 0 if none does."""
    return np.maximum.accumulate(np.where(available > 0, np.arange(len(available)), 0))


def solve_subset_sum(capacity: int, available: np.ndarray) -> np.ndarray:
    """Return the count per available length that best fills ``capacity``, preferring long pieces.

    Reachable sums are tracked in an integer bitset: bit ``n`` is set if ``n`` is reachable.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length in np.flatnonzero(available[: capacity + 1])[::-1].tolist():
        for copies in _binary_split(min(int(available[length]), capacity // length)):
            steps.append((length, copies, reachable))
            reachable |= (reachable << copies * length) & capacity_mask
        if reachable >> capacity:
            break
    selected = np.zeros_like(available)
    filled = reachable.bit_length() - 1
    for length, copies, reachable_before in reversed(steps):
        if not (reachable_before >> filled) & 1:
            selected[length] += copies
            filled -= copies * length
    return selected


def _assign_actual_lengths(
    first_length: int, planned: list[int], available: np.ndarray, tolerance: int
) -> np.ndarray:
    """Return the count per actual length for ``first_length`` and the ``planned`` sizes after it.

    Actual lengths differ slightly from their class size. The last two are chosen jointly to
    compensate, and any remaining space is filled by best fit. If that leaves more slack than planned,
    as happens when few lengths are available, all pieces after the first are reselected.
    """
    pool = available.copy()
    capacity = len(available) - 1 - first_length
    pool[first_length] -= 1
    remaining = pool.copy()
    slack = capacity
    planned_slack = max(0, capacity - sum(planned))
    while len(candidates := np.flatnonzero(remaining[: slack + 1])):
        length, copies = candidates[-1], 1
        if len(planned) >= 2:
            penalty = np.abs(candidates - planned[0]) / tolerance
            if len(planned) == 2:
                penalty = (
                    penalty**2
                    + slack
                    - candidates
                    - _longest_available_lengths(remaining)[slack - candidates]
                )
            length = candidates[penalty.argmin()]
        else:
            copies = min(remaining[length], slack // length)
        remaining[length] -= copies
        slack = slack - copies * length
        planned = planned[1:]
    if slack > planned_slack:
        repacked = solve_subset_sum(capacity, pool)
        num_pieces = (pool - remaining).sum()
        # Using more pieces would consume short ones that other configurations need.
        if (
            repacked @ np.arange(len(available)) > capacity - slack
            and repacked.sum() <= num_pieces
        ):
            remaining = pool - repacked
    return available - remaining


def plan_sequences(histogram: np.ndarray) -> Counter:
    """Return the number of sequences per packing pattern, covering the histogram exactly.

    ``histogram[n]`` counts the pieces of length ``n``, from 1 to the capacity. A pattern is a
    tuple of (length, copies) pairs. Pieces left over after rounding are planned in another pass.
    """
    available, capacity, plan = histogram.copy(), len(histogram) - 1, Counter()
    while len(lengths := np.flatnonzero(available)):
        classes = np.array_split(lengths, min(_SIZE_CLASSES, len(lengths)))
        demands = np.array([available[members].sum() for members in classes])
        sizes = np.array(
            [
                int(np.average(members, weights=available[members]))
                for members in classes
            ]
        )
        usage = solve_fractional_cover(sizes, demands, capacity)

        # Round cumulative totals so that rounding errors cancel. Place long pieces first because
        # they are the hardest to fit.
        ordered = sorted(usage, key=lambda counts: counts[::-1], reverse=True)
        totals = np.ceil(np.cumsum([usage[counts] for counts in ordered])).astype(
            np.int64
        )
        for counts, repeats in zip(ordered, np.diff(totals, prepend=0)):
            longest_class = classes[np.flatnonzero(counts)[-1]]
            planned = np.repeat(sizes, counts)[-2::-1].tolist()
            while repeats and available[longest_class].any():
                first_length = int(longest_class[available[longest_class] > 0][-1])
                selected = _assign_actual_lengths(
                    first_length, planned, available, max(1, capacity // _SIZE_CLASSES)
                )
                used = np.flatnonzero(selected)[::-1]
                num_sequences = min(repeats, (available[used] // selected[used]).min())
                plan[tuple(zip(used.tolist(), selected[used].tolist()))] += int(
                    num_sequences
                )
                available -= num_sequences * selected
                repeats -= num_sequences
    return plan
