"""SetSketch: a mergeable, locality-sensitive sketch of a set (Ertl, VLDB 2021).

Each element generates an exponentially distributed value per register. A register stores the
minimum value, quantized to a power of the base, as a 16-bit exponent.
"""

from __future__ import annotations

import numpy as np

from shoalmark.llm.words import GOLDEN_GAMMA, RaggedArray, mix64

REGISTERS = 256

_BASE = 1.001
_RATE = 20.0
_LIKELIHOOD_GRID = (np.arange(100) + 0.5) / 100


def sketch(sets: RaggedArray) -> np.ndarray:
    """Compute the registers for each set of 64-bit hashes. An empty set gives all zeros.

    Each element generates the increasing arrival times of a Poisson process, each assigned to a
    random register. An element stops once its arrival time exceeds all current minima, which for
    most elements happens on the first draw.
    """
    minima = np.full((len(sets.sizes), REGISTERS), np.inf)
    seeds = sets.values
    set_idx = sets.owners
    last_arrivals = np.zeros(len(sets.values))
    num_draws = 0
    while len(seeds):
        draw_idx = np.arange(num_draws, num_draws + 1 + num_draws // 2, dtype=np.uint64)
        random_bits = mix64(seeds + GOLDEN_GAMMA * (draw_idx[:, None] + 1))
        arrivals = last_arrivals - np.cumsum(
            np.log(((random_bits >> 16) + 0.5) / 2**48), axis=0
        )
        register_idx = set_idx * REGISTERS + (random_bits & REGISTERS - 1).view(
            np.int64
        )
        np.minimum.at(minima.ravel(), register_idx.ravel(), arrivals.ravel())
        is_active = arrivals[-1] < minima.max(axis=1)[set_idx]
        seeds = seeds[is_active]
        set_idx = set_idx[is_active]
        last_arrivals = arrivals[-1][is_active]
        num_draws += len(draw_idx)
    exponents = np.floor(1 - np.log(minima / (_RATE * REGISTERS)) / np.log(_BASE))
    return exponents.clip(0, 2**16 - 1).astype(np.uint16)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of their union."""
    return np.maximum(left, right)


def band_width(similarity: float, miss_rate: float) -> int:
    """Return the largest LSH band width that meets ``miss_rate`` at ``similarity``, or 1 if none."""
    valid_widths = (
        width
        for width in range(1, REGISTERS + 1)
        if (1 - similarity**width) ** (REGISTERS // width) <= miss_rate
    )
    return max(valid_widths, default=1)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each sketch to one 64-bit key per LSH band, using a different hash for each band."""
    num_bands = REGISTERS // width
    weighted = registers[:, : num_bands * width] * mix64(
        np.arange(1, num_bands * width + 1, dtype=np.uint64)
    )
    return weighted.reshape(-1, num_bands, width).sum(axis=2).view(np.int64)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate one set's Jaccard similarity to each other set by joint maximum likelihood.

    Uses the set sizes and the counts of greater, smaller and equal registers, which is more precise
    than using only the fraction of equal registers. All sets must be non-empty.
    """
    size_fraction = (size / (size + other_sizes))[:, None]
    other_fraction = 1 - size_fraction
    similarity = (
        np.minimum(size_fraction / other_fraction, other_fraction / size_fraction)
        * _LIKELIHOOD_GRID
    )
    prob_greater, prob_smaller = (
        -np.log1p((b * similarity - a) * (1 - 1 / _BASE)) / np.log(_BASE)
        for a, b in ((size_fraction, other_fraction), (other_fraction, size_fraction))
    )
    num_greater = np.count_nonzero(registers > other_registers, axis=1, keepdims=True)
    num_smaller = np.count_nonzero(registers < other_registers, axis=1, keepdims=True)
    log_likelihood = num_greater * np.log(prob_greater) + num_smaller * np.log(
        prob_smaller
    )
    log_likelihood += (REGISTERS - num_greater - num_smaller) * np.log1p(
        -prob_greater - prob_smaller
    )
    return similarity[np.arange(len(other_registers)), log_likelihood.argmax(axis=1)]
