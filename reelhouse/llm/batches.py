"""Small helpers for vectorised work on batches of texts inside tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Characters worked on at once.  One longer text makes a slice of its own.
SLICE_CHARS = 1_000_000


def slices(lengths: Sequence[int], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of neighbouring texts of at most ``limit`` characters together."""
    start, total = 0, 0
    for i, length in enumerate(lengths):
        if total and total + length > limit:
            yield start, i
            start, total = i, 0
        total += length + 1
    if start < len(lengths):
        yield start, len(lengths)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys so that any of their bits can serve as a hash."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
