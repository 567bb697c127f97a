"""Word shingles of many texts at once, as 64-bit hashes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from reelhouse.llm.batches import mixed

BASE = 0x5851F42D4C957F2D
WORD_BYTES = np.array([i >= 128 or chr(i).isalnum() for i in range(256)])


@lru_cache(maxsize=2)
def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse modulo 2**64."""
    up, down = np.full(size, BASE, np.uint64), np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of ``BASE`` and of its inverse."""
    return _power_table(1 << (size - 1).bit_length())


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every word; words are runs of letters and digits, in lower case."""
    coded = [t.lower().encode() for t in texts]
    data = np.frombuffer(b"\n".join(coded) + b"\n", np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], WORD_BYTES[data].view(np.int8), [0]])))
    begin, end = edges[::2], edges[1::2]
    up, down = powers(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * up[: len(data)], dtype=np.uint64)])
    starts = np.concatenate([[0], np.cumsum([len(c) + 1 for c in coded])])
    return np.searchsorted(starts, begin, "right") - 1, mixed((sums[end] - sums[begin]) * down[begin])


def shingle_hashes(texts: list[str], size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every run of ``size`` words; a shorter text is one shingle of all its words.

    A shingle that a text repeats gets another hash each time, so that the
    hashes of a text form a set in which a shingle weighs as often as it
    occurs.
    """
    doc, word = word_hashes(texts)
    counts = np.bincount(doc, minlength=len(texts))
    first = np.cumsum(counts) - counts
    left = np.repeat(first + counts, counts) - np.arange(len(doc))  # words from here to the text's end
    total = word.copy()
    for j in range(1, size):
        reach = left > j
        total[reach] = total[reach] * np.uint64(BASE) + word[np.flatnonzero(reach) + j]
    kept = (left >= size) | ((counts < size)[doc] & (np.arange(len(doc)) == first[doc]))
    doc, total = doc[kept], mixed(total[kept])
    order = np.lexsort((total, doc))
    doc, total = doc[order], total[order]
    fresh = np.r_[True, (doc[1:] != doc[:-1]) | (total[1:] != total[:-1])] if len(doc) else np.zeros(0, bool)
    runs = np.flatnonzero(fresh)
    repeat = np.arange(len(doc)) - np.repeat(runs, np.diff(np.r_[runs, len(doc)]))
    return doc, mixed(total + repeat.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def similarities(left: list[str], right: list[str], size: int = 5) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of each pair; 1 for pairs without words."""
    (a, x), (b, y) = shingle_hashes(left, size), shingle_hashes(right, size)
    seed = lambda doc: mixed(doc.astype(np.uint64) + np.uint64(1))
    common = np.isin(x ^ seed(a), y ^ seed(b))
    shared = np.bincount(a[common], minlength=len(left))
    joint = np.bincount(a, minlength=len(left)) + np.bincount(b, minlength=len(left)) - shared
    return np.where(joint > 0, shared / np.maximum(joint, 1), 1.0)
