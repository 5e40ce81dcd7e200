"""Zstandard dictionary training."""

from __future__ import annotations

import zstandard

# The Zstandard trainer rejects inputs below these limits.
_MIN_SAMPLES, _MIN_BYTES = 8, 1024


def train_dictionary(
    samples: list[bytes], size: int, level: int, segment_bytes: int = 64
) -> bytes:
    """Train a dictionary of at most ``size`` bytes from the samples' most useful segments.

    Falls back to a raw-content dictionary of the samples if there is too little training data.
    """
    if len(samples) < _MIN_SAMPLES or sum(map(len, samples)) < _MIN_BYTES:
        return (bytes(8) + b"".join(samples))[:size]
    dictionary = zstandard.train_dictionary(
        size, samples, k=segment_bytes, d=8, split_point=1.0, steps=1, level=level
    )
    return dictionary.as_bytes()
