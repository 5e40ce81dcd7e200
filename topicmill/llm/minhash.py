"""Shingling, MinHash signatures, and pairwise document comparison within a bounded tile."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from topicmill.errors import InvalidSettings
from topicmill.llm.texts import (
    NON_WHITESPACE_MASK,
    WordBatch,
    as_lists,
    lengths_to_bounds,
    flatten_bytes,
    mix64,
    concat_ranges,
)

# A signature stores 16 bits of each MinHash value.
VALUE_BYTES = 2
# Bit flags for the sides of a tile. A document can be on both.
LEFT, RIGHT = 1, 2
_SHINGLE_BATCH_SIZE = 256
# Pairs estimated up to this many standard deviations below the threshold are still verified.
_DEVIATIONS = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH with a configurable Jaccard threshold and banding scheme.

    With the defaults, the probability that a pair shares no band is about 1 in 800,000 at the
    threshold, and 1 in 400 million at a similarity of 0.8.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 50
    band_rows: int = 5
    seed: int = 42

    def __post_init__(self) -> None:
        sizes = (self.shingle_words, self.bands, self.band_rows, self.min_percent)
        if min(sizes) < 1 or self.min_percent > 100:
            raise InvalidSettings(
                "sizes must be positive, and min_percent from 1 to 100"
            )

    @property
    def n_hashes(self) -> int:
        """The number of hash values in a signature."""
        return self.bands * self.band_rows

    def shingle_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        shingles, offsets = WordBatch(texts, NON_WHITESPACE_MASK).shingles(
            self.shingle_words
        )
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        unique_idx = np.flatnonzero(is_first[:-1])
        return as_lists(
            shingles[unique_idx].view(np.int64), np.searchsorted(unique_idx, offsets)
        )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's ``n_shingles``, shingle set ``digest`` and MinHash ``signature``.

        The hash functions form a universal family: each multiplies by a random odd 64-bit integer.
        """
        multipliers = np.random.PCG64(self.seed).random_raw(self.n_hashes) | np.uint64(
            1
        )
        sets = self.shingle_sets(texts)
        shingles = sets.values.to_numpy().view(np.uint64)
        offsets = sets.offsets.to_numpy()
        minima = np.full((len(texts), self.n_hashes), ~np.uint64(0))
        digests = []
        for doc_minima, (start, end) in zip(minima, pairwise(offsets.tolist())):
            doc_shingles = shingles[start:end]
            digests.append(hashlib.sha256(doc_shingles).digest()[:16])
            for i in range(0, len(doc_shingles), _SHINGLE_BATCH_SIZE):
                hashes = doc_shingles[i : i + _SHINGLE_BATCH_SIZE, None] * multipliers
                np.minimum(doc_minima, hashes.min(axis=0), out=doc_minima)
        signatures = [row.tobytes() for row in mix64(minima).astype("<u2")]
        return pa.StructArray.from_arrays(
            [np.diff(offsets).astype(np.int64), digests, signatures],
            ["n_shingles", "digest", "signature"],
        )

    def links(self, tile: pa.Table) -> pa.Table:
        """Match a tile's two sides by signature, then verify pairs by exact Jaccard similarity.

        Only edges that merge two components are returned, so there are fewer edges than documents.
        """
        components = tile["component"].to_numpy().copy()
        doc_ids = tile["doc_id"].to_pylist()
        get_sets = cache(
            lambda: _EncodedSets(self.shingle_sets(tile["text"].combine_chunks()))
        )
        edges = []
        for row, candidates in self._close_signatures(tile, components):
            intersection_sizes, union_sizes = get_sets().overlaps(row, candidates)
            for other in candidates[
                100 * intersection_sizes >= self.min_percent * union_sizes
            ]:
                if components[other] != components[row]:
                    components[components == components[other]] = components[row]
                    edges.append({"a": doc_ids[row], "b": doc_ids[other]})
        return pa.Table.from_pylist(
            edges, pa.schema({"a": pa.int64(), "b": pa.int64()})
        )

    def _close_signatures(
        self, tile: pa.Table, components: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each left row with its right-side signature matches from other components."""
        packed, _ = flatten_bytes(tile["signature"].combine_chunks())
        signatures = np.frombuffer(packed, "<u2").reshape(len(tile), self.n_hashes)
        expected = self.n_hashes * self.min_percent / 100
        min_matches = expected - _DEVIATIONS * math.sqrt(
            expected * (1 - self.min_percent / 100)
        )
        sides = tile["side"].to_numpy()
        right_rows = np.flatnonzero(sides & RIGHT)
        for row in np.flatnonzero(sides & LEFT):
            other_rows = right_rows[components[right_rows] != components[row]]
            n_matches = (signatures[other_rows] == signatures[row]).sum(
                axis=1, dtype=np.int32
            )
            if len(candidates := other_rows[n_matches >= min_matches]):
                yield row, candidates


class _EncodedSets:
    """Dictionary-encoded sets for vectorised one-to-many comparison."""

    def __init__(self, sets: pa.ListArray) -> None:
        distinct, self._elements = np.unique(
            sets.values.to_numpy(), return_inverse=True
        )
        self._bounds = sets.offsets.to_numpy().astype(np.int64)
        self._is_own = np.zeros(len(distinct), bool)

    def overlaps(
        self, row: int, other_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of set ``row`` with each of ``other_rows``."""
        elements = self._elements[self._bounds[row] : self._bounds[row + 1]]
        sizes = self._bounds[other_rows + 1] - self._bounds[other_rows]
        self._is_own[elements] = True
        is_shared = self._is_own[
            self._elements[concat_ranges(self._bounds[other_rows], sizes)]
        ]
        self._is_own[elements] = False
        n_shared = np.add.reduceat(
            is_shared, lengths_to_bounds(sizes)[:-1], dtype=np.int64
        )
        return n_shared, len(elements) + sizes - n_shared
