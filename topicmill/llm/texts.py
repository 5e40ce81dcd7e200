"""Vectorized text processing on flat NumPy arrays, avoiding per-word Python loops in tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
# Per-row overhead added to the text size, which caps the number of rows in a chunk.
ROW_BYTES = 256

# Constants of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIXERS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    for shift, factor in _MIXERS:
        values = (values ^ (values >> shift)) * factor
    return values ^ (values >> 31)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def bounds_to_run_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each position."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each run, or 0 for an empty run."""
    sums = np.zeros(len(bounds) - 1, values.dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty])
    return sums


def as_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per run of values."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def as_binaries(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per run of bytes."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_narrow_bytes(numbers: np.ndarray) -> bytes:
    """Serialize non-negative integers in the smallest dtype that fits, then append its byte width."""
    width = np.min_scalar_type(int(numbers.max(initial=0))).itemsize
    return numbers.astype(f"<u{width}").tobytes() + bytes([width])


def from_narrow_bytes(data: bytes) -> np.ndarray:
    """Deserialize integers written by ``to_narrow_bytes``."""
    return np.frombuffer(data, f"<u{data[-1]}", (len(data) - 1) // data[-1])


def flatten_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and each text's bounds. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64)[filled.offset :][: len(filled) + 1]
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and each text's bounds. Nulls are treated as empty."""
    points = np.frombuffer(flatten_bytes(texts)[0].decode().encode("utf-32-le"), "<u4")
    return points, lengths_to_bounds(pc.utf8_length(texts).fill_null(0).to_numpy())


def chunk_slices(texts: pa.Array, target_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slice a batch at text boundaries into even chunks of about ``target_bytes`` plus one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    n_chunks = max(1, round(sizes.sum() / target_bytes))
    chunk_ids = lengths_to_bounds(sizes)[:-1] * n_chunks // sizes.sum()
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def _byte_mask_excluding(separators: Iterable[int]) -> bytes:
    excluded = set(separators)
    return bytes(byte not in excluded for byte in range(256))


# Lookup tables of word bytes: all except ASCII whitespace, or all except ASCII non-alphanumerics.
NON_WHITESPACE_MASK = _byte_mask_excluding(b" \t\n\v\f\r")
NON_PUNCTUATION_MASK = _byte_mask_excluding(
    byte for byte in range(128) if not chr(byte).isalnum()
)


class WordBatch:
    """The ASCII-lowercased words of a batch of texts. ``bounds`` holds each text's word offsets."""

    def __init__(self, texts: pa.Array, word_mask: bytes) -> None:
        data, text_bounds = flatten_bytes(texts)
        self._data = data.lower()
        self._inside = np.frombuffer(data.translate(word_mask), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[text_bounds] = False
        self._starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.lengths = (
            np.flatnonzero(self._inside & ~continues_word[1:]) + 1 - self._starts
        )
        self.bounds = np.searchsorted(self._starts, text_bounds)

    def spellings(self) -> pa.Array:
        """Return the bytes of each word."""
        word_bytes = np.frombuffer(self._data, np.uint8)[self._inside]
        return as_binaries(word_bytes, lengths_to_bounds(self.lengths))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word by summing the hashes of its 8-byte blocks."""
        sliding_blocks = np.ndarray(
            len(self._data), "<u8", self._data + bytes(8), strides=(1,)
        )

        def hash_blocks(starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            remaining = bytes_left.view(np.uint64)
            return mix64(
                (sliding_blocks[starts] << ((8 - np.minimum(remaining, 8)) << 3))
                + remaining * _GOLDEN_RATIO_64
            )

        hashes = hash_blocks(self._starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > 8)
        n_extra_blocks = (self.lengths[long_words] - 1) >> 3
        word_ids = np.repeat(long_words, n_extra_blocks)
        offsets = concat_ranges(1, n_extra_blocks) << 3
        np.add.at(
            hashes,
            word_ids,
            hash_blocks(
                self._starts[word_ids] + offsets, self.lengths[word_ids] - offsets
            ),
        )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of each shingle of ``width`` words, and each text's bounds.

        A text with at least one but fewer than ``width`` words yields one shingle of all its words.
        """
        hashes = self.hashes()
        n_words = np.diff(self.bounds)
        counts = np.where(n_words < width, np.sign(n_words), n_words - width + 1)
        starts = concat_ranges(self.bounds[:-1], counts)
        ends = np.repeat(self.bounds[1:], counts)
        shingles = np.zeros(len(starts), np.uint64)
        for indices in (starts + step for step in range(width)):
            shingles = shingles * _GOLDEN_RATIO_64 + hashes.take(
                indices, mode="clip"
            ) * (indices < ends)
        return mix64(shingles), lengths_to_bounds(counts)
