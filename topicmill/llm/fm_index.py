"""A word-level FM-index for one shard (Ferragina and Manzini, 2000), with vectorised lookups."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from topicmill.llm.texts import lengths_to_bounds

SAMPLE_EVERY = 16
# Padding value for phrases shorter than the others in a batch.
NO_SYMBOL = -1


class RankedBits:
    """A bit vector that supports rank queries."""

    def __init__(self, packed: bytes) -> None:
        self.packed = packed
        self._words = np.frombuffer(packed, "<i8")
        self._before = lengths_to_bounds(np.bitwise_count(self._words.view(np.uint64)))
        self.n_ones = int(self._before[-1])

    @classmethod
    def of(cls, bits: np.ndarray) -> RankedBits:
        """Pack booleans into 64-bit words, padded so that position ``len(bits)`` is valid."""
        packed = np.packbits(bits, bitorder="little").tobytes()
        return cls(packed.ljust(8 * (len(bits) // 64 + 1), b"\0"))

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the bit at each position is set."""
        return (self._words[positions >> 6] >> (positions & 63)) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        lower_bits = self._words[positions >> 6] & ~(-1 << (positions & 63))
        return self._before[positions >> 6] + np.bitwise_count(
            lower_bits.view(np.uint64)
        )


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    ``symbols`` must end with a 0 sentinel that appears nowhere else.
    """
    n = len(symbols)
    rank = symbols.astype(np.int64)
    order = np.arange(n)
    tied = np.arange(n)
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = (rank[suffixes] << 32) | rank.take(suffixes + prefix_length, mode="clip")
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_group_start = np.diff(keys[key_order], prepend=-1, append=-1) != 0
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start[:-1])
        tied = tied.compress(~(is_group_start[:-1] & is_group_start[1:]))
        prefix_length *= 2
    return order


@dataclass(frozen=True)
class FmIndex:
    """A text's Burrows-Wheeler transform stored as a wavelet tree, with a sampled suffix array.

    The tree is stored level by level, least significant bit first. This puts its leaves in suffix
    array order, so a root-to-leaf traversal steps back one position in the text (LF mapping).
    """

    length: int
    levels: list[RankedBits]
    is_sampled: RankedBits
    samples: np.ndarray

    @classmethod
    def build(cls, text: np.ndarray) -> FmIndex:
        """Build an index over a sequence of positive integer symbols."""
        text = np.append(text, 0).astype(np.int32)
        order = suffix_array(text)
        symbols, levels = text[order - 1], []
        for bit in range(int(text.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            levels.append(RankedBits.of(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )
        is_sampled = order % SAMPLE_EVERY == 0
        return cls(
            len(text),
            levels,
            RankedBits.of(is_sampled),
            order[is_sampled].astype("<u4"),
        )

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's first suffix array row and match count, using backward search."""
        bounds = np.repeat([[0], [self.length]], len(phrases), axis=1)
        for symbols in phrases.T[::-1]:
            active = np.flatnonzero((bounds[0] < bounds[1]) & (symbols != NO_SYMBOL))
            rows = bounds[:, active]
            active_symbols = symbols[active]
            for bit, level in enumerate(self.levels):
                rows = self._descend(level, rows, active_symbols & (1 << bit) != 0)
            bounds[:, active] = rows * (active_symbols >> len(self.levels) == 0)
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Map suffix array rows to text positions by stepping back to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_EVERY):
            sampled = self.is_sampled.get(rows)
            positions[pending[sampled]] = (
                self.samples[self.is_sampled.rank(rows[sampled])] + steps
            )
            rows, pending = rows[~sampled], pending[~sampled]
            for level in self.levels:
                rows = self._descend(level, rows, level.get(rows))
        return positions

    def _descend(
        self, level: RankedBits, rows: np.ndarray, is_set: np.ndarray
    ) -> np.ndarray:
        ranks = level.rank(rows)
        return np.where(is_set, self.length - level.n_ones + ranks, rows - ranks)
