"""Locality-sensitive hashing (LSH) for edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucky, STOC 2016) is a random walk over a string.
Each step emits the current symbol, then advances or stays based on a random bit derived from the
step and the symbol. An edit misaligns two walks, but they tend to realign and then stay aligned.
Strings with a small edit distance thus get embeddings with a small Hamming distance, so sampling a
few positions gives a key they often share. Here symbols are word hashes, and 0 terminates a string.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Maximum steps between the two positions a repetition samples, which are usually different words.
_MAX_SAMPLE_GAP = 5
_MAX_REPETITIONS = 96
_REPETITIONS_PER_TRY = 8
_TRIALS = 2000


@dataclass(frozen=True)
class Embedding:
    """Independent walks with per-step multipliers (``coins``) and sampled steps (``samples``)."""

    coins: np.ndarray
    samples: np.ndarray

    @classmethod
    def draw(
        cls, span: int, gap: int, repetitions: int, rng: np.random.Generator
    ) -> Embedding:
        """Generate random walks over about ``span`` symbols, with log-uniformly sampled steps.

        The first walk is sampled at step 0, so that every string longer than ``gap`` has
        a key.
        """
        num_steps = 2 * span
        first_samples = (num_steps ** rng.random(repetitions)).astype(int) - 1
        first_samples[0] = 0
        coins = (
            rng.integers(2**32, size=(repetitions, num_steps + gap), dtype=np.uint32)
            | 1
        )
        return cls(coins, np.column_stack([first_samples, first_samples + gap]))

    @classmethod
    def blind(cls) -> Embedding:
        """Return a single walk with no samples, which maps all strings to the same key."""
        return cls(np.zeros((1, 0), np.uint32), np.zeros((1, 0), int))

    def __len__(self) -> int:
        return len(self.coins)

    def __getitem__(self, index: slice | np.ndarray) -> Embedding:
        return Embedding(self.coins[index], self.samples[index])

    def keys(
        self, symbols: np.ndarray, starts: np.ndarray, backward: bool = False
    ) -> np.ndarray:
        """Return a key per repetition (row) and start (column); 0 if a sample is past the end."""
        # Walks end at their last sample. Sort longest first so the active ones form a prefix slice.
        lengths = self.samples.max(axis=1, initial=-1) + 1
        order = np.argsort(-lengths)
        walks = self[order]
        advance = np.subtract if backward else np.add
        positions = np.tile(starts, (len(self), 1))
        keys = np.repeat(order.astype(np.uint64)[:, None] + 1, len(starts), axis=1)
        for step in range(lengths.max()):
            active = positions[: np.count_nonzero(lengths > step)]
            current_symbols = symbols.take(active)
            for walk in np.flatnonzero((walks.samples == step).any(axis=1)):
                updated_keys = keys[walk] * 0x1_0000_01B3 + current_symbols[walk]
                keys[walk] = updated_keys * (current_symbols[walk] > 0)
            advance(
                active,
                current_symbols * walks.coins[: len(active), step, None] >> 31,
                out=active,
            )
        return keys[np.argsort(order)]


def _apply_random_edits(
    strings: np.ndarray, spacing: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return copies with one substitution, deletion or insertion per ``spacing`` symbols.

    Each copy uses a single edit type, since mixed edits can cancel out each other's shifts.
    """
    positions = np.arange(0, strings.size, spacing)
    positions += rng.integers(spacing, size=len(positions))
    new_symbols = rng.integers(1, 2**32, len(positions), np.uint32)
    substituted = strings.copy()
    substituted.flat[positions] = new_symbols
    copies = (
        substituted,
        np.delete(strings, positions),
        np.insert(strings, positions, new_symbols),
    )
    return [edited.reshape(len(strings), -1) for edited in copies]


def _repetitions_needed(
    embedding: Embedding,
    originals: np.ndarray,
    copies: np.ndarray,
    max_miss_rate: float,
) -> int | None:
    """Return the fewest repetitions that meet ``max_miss_rate``, or None if it is never met.

    A miss is a copy that shares no key with its original.
    """
    padded_strings = [np.pad(rows, [(0, 0), (0, 1)]) for rows in (originals, copies)]
    unmatched = np.arange(len(originals))
    for batch_start in range(0, len(embedding), _REPETITIONS_PER_TRY):
        batch = embedding[batch_start : batch_start + _REPETITIONS_PER_TRY]
        original_keys, copy_keys = (
            batch.keys(rows.ravel(), unmatched * rows.shape[1])
            for rows in padded_strings
        )
        is_matched = np.logical_or.accumulate(
            (original_keys == copy_keys) & (original_keys > 0)
        )
        meets_target = np.count_nonzero(~is_matched, axis=1) <= max_miss_rate * len(
            originals
        )
        if meets_target.any():
            return batch_start + 1 + int(meets_target.argmax())
        unmatched = unmatched[~is_matched[-1]]
    return None


def calibrate_embedding(
    span: int, length: int, spacing: int, recall: float
) -> Embedding:
    """Return the smallest embedding that achieves ``recall`` on strings of ``length`` symbols.

    Test copies have one edit per ``spacing`` symbols, and the target must be met separately for
    each edit type. The theoretical distortion bound is far too loose for sizing, so recall is
    measured empirically, with half the allowed miss rate as a safety margin. If no sampling meets
    the target, this falls back to the constant-key ``Embedding.blind``, which has perfect recall.
    """
    if spacing > 1:
        rng = np.random.default_rng([span, length, spacing])
        width = spacing * (2 * length // spacing + 1)
        strings = rng.integers(1, 2**32, (_TRIALS, width), np.uint32)
        edited_copies = _apply_random_edits(strings, spacing, rng)
        for gap in range(min(_MAX_SAMPLE_GAP, length - 1), -1, -1):
            candidate = Embedding.draw(span, gap, _MAX_REPETITIONS, rng)
            required_repetitions = [
                _repetitions_needed(
                    candidate, strings[:, :length], copies, (1 - recall) / 2
                )
                for copies in edited_copies
            ]
            if all(required_repetitions):
                return candidate[: max(required_repetitions)]
    return Embedding.blind()
