"""Locality-sensitive hashing (LSH) for edit distance, and exact edit distance computation.

Uses the CGK embedding from Chakraborty, Goldenberg and Koucký, "Streaming Algorithms for Embedding and Computing Edit
Distance in the Low Distance Regime" (2016). At each step, a random walk emits the current symbol, and a random bit
determined by the step and that symbol decides whether it advances. Two walks misaligned by an edit quickly
resynchronize, so a small edit distance maps to a small Hamming distance, for which coordinate sampling is an LSH.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

SAMPLES_PER_TABLE = 4
TABLES_PER_WALK = 4
MAX_WALKS = 1024
_WALKS_PER_TRIAL = 8
_CELLS_PER_BATCH = 1 << 21
_PADDING = 0


class Hashing(NamedTuple):
    """LSH parameters for independent random walks, each with several hash tables that sample its embedding."""

    coins: (
        np.ndarray
    )  # (step, walk): odd multiplier; the walk advances if its product with a symbol has the top bit set
    steps: np.ndarray  # (walk, table, sample): embedding coordinate to sample
    weights: (
        np.ndarray
    )  # (walk, table, sample): multiplier of that coordinate in the table's hash key

    @classmethod
    def random(cls, length: int, n_walks: int, rng: np.random.Generator) -> "Hashing":
        """Generate random hash parameters for sequences of ``length`` symbols.

        A walk consumes them in ``2 * length`` steps on average; further steps would emit padding.
        """
        shape = n_walks, TABLES_PER_WALK, SAMPLES_PER_TABLE
        # Sample one coordinate from each quarter, since adjacent coordinates often repeat a symbol.
        quantiles = (
            np.arange(SAMPLES_PER_TABLE) + rng.random(shape)
        ) / SAMPLES_PER_TABLE
        return cls(
            rng.integers(0, 2**32, (2 * length, n_walks), np.uint32) | 1,
            (quantiles * 2 * length).astype(np.int64),
            rng.integers(0, 2**64, shape, np.uint64) | 1,
        )

    def embed(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the CGK embeddings of each window ``symbols[start:end]``, indexed by (step, walk, window)."""
        n_steps, n_walks = self.coins.shape
        embeddings = np.empty((n_steps, n_walks, len(starts)), np.uint32)
        positions = np.tile(starts, (n_walks, 1))
        for step in range(n_steps):
            embeddings[step] = np.where(
                positions < ends, symbols.take(positions, mode="clip"), _PADDING
            )
            positions += (embeddings[step] * self.coins[step, :, None]) >> 31
        return embeddings

    def keys(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Hash windows in bounded batches, yielding each batch's offset and its keys indexed by (window, table)."""
        batch_size = max(1, _CELLS_PER_BATCH // max(self.coins.size, self.steps.size))
        walk_idx = np.arange(len(self.steps))[:, None, None]
        for offset in range(0, len(starts), batch_size):
            embeddings = self.embed(
                symbols,
                starts[offset : offset + batch_size],
                ends[offset : offset + batch_size],
            )
            keys = (embeddings[self.steps, walk_idx] * self.weights[..., None]).sum(
                axis=2
            )
            yield offset, keys.reshape(-1, keys.shape[-1]).T

    def sequence_keys(self, sequences: Sequence[Sequence[int]]) -> np.ndarray:
        """Return the hash keys of complete word ID sequences, indexed by (sequence, table)."""
        offsets = np.cumsum([0, *map(len, sequences)])
        symbols = as_symbols(np.concatenate(sequences))
        return np.concatenate(
            [keys for _, keys in self.keys(symbols, offsets[:-1], offsets[1:])]
        )


def as_symbols(word_ids: np.ndarray) -> np.ndarray:
    """Hash small word IDs to 32-bit symbols that collide neither with each other nor with the padding value."""
    hashed = (word_ids.astype(np.uint32) + 1) * np.uint32(0x9E3779B1)
    return hashed ^ hashed >> 15


def tuned(
    shortest: int, longest: int, edit_rate: float, recall: float, seed: int
) -> Hashing:
    """Build a ``Hashing``, adding walks until it reaches ``recall`` on simulated copies with the maximum allowed edits.

    Originals have ``shortest`` to ``longest`` symbols. As in a real search, each copy is hashed through a window of
    ``longest`` symbols that extends into unrelated text.
    """
    rng = np.random.default_rng([seed, longest])
    n_trials = int(np.clip(10 / (1 - recall), 200, 10_000))
    originals = [
        rng.integers(1, 2**24, length)
        for length in rng.integers(shortest, longest + 1, n_trials)
    ]
    windows = [
        _apply_random_edits(original, int(edit_rate * len(original)), longest, rng)
        for original in originals
    ]
    missed, hashers = np.arange(n_trials), []
    while len(missed) > (1 - recall) * n_trials:
        if len(hashers) * _WALKS_PER_TRIAL >= MAX_WALKS:
            raise ValueError(
                f"{MAX_WALKS} walks do not reach a recall of {recall} at an edit rate of {edit_rate}"
            )
        hashers.append(hasher := Hashing.random(shortest, _WALKS_PER_TRIAL, rng))
        original_keys, window_keys = (
            hasher.sequence_keys([sequences[trial] for trial in missed])
            for sequences in (originals, windows)
        )
        missed = missed[(original_keys != window_keys).all(axis=1)]
    coins, steps, weights = zip(*hashers)
    return Hashing(
        np.concatenate(coins, axis=1), np.concatenate(steps), np.concatenate(weights)
    )


def _apply_random_edits(
    original: np.ndarray, n_edits: int, length: int, rng: np.random.Generator
) -> list[int]:
    edited = original.tolist()
    for edit_type, symbol in zip(
        rng.integers(0, 3, n_edits), rng.integers(1, 2**24, n_edits)
    ):
        position = int(rng.random() * len(edited))
        n_deleted, inserted = ((1, [symbol]), (1, []), (0, [symbol]))[edit_type]
        edited[position : position + n_deleted] = inserted
    return (edited + rng.integers(1, 2**24, length).tolist())[:length]


def find_approximate_matches(
    pattern: Sequence[int], text: Sequence[int], max_edits: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(edits, start, end)`` for disjoint spans of ``text`` within ``max_edits`` of ``pattern``, best first."""
    candidates = sorted(
        (edits, end)
        for end, edits in enumerate(_iter_edit_distances(pattern, text), 1)
        if edits <= max_edits
    )
    covered = bytearray(len(text))
    for edits, end in candidates:
        if covered.find(1, max(0, end - len(pattern) + edits), end) >= 0:
            continue
        reversed_window = text[max(0, end - len(pattern) - edits) : end][::-1]
        start = (
            end
            - 1
            - list(
                _iter_edit_distances(pattern[::-1], reversed_window, anchored=True)
            ).index(edits)
        )
        if not any(covered[start:end]):
            covered[start:end] = b"\1" * (end - start)
            yield edits, start, end


def _iter_edit_distances(
    pattern: Sequence[int], text: Sequence[int], anchored: bool = False
) -> Iterator[int]:
    """For each position in ``text``, yield the minimum edit distance from ``pattern`` to a span ending there.

    If ``anchored``, spans must start at the beginning of the text. Uses the bit-vector algorithm of Myers (1999):
    ``vert_pos`` and ``vert_neg`` encode the +1 and -1 vertical deltas in one column of the dynamic programming matrix.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    distance = len(pattern)
    last_bit = len(pattern) - 1
    full_mask = (1 << len(pattern)) - 1
    vert_pos, vert_neg = full_mask, 0
    for symbol in text:
        match_or_neg = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = ((match_or_neg & vert_pos) + vert_pos ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos) & full_mask
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        horiz_pos = horiz_pos << 1 | anchored
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
        yield distance
