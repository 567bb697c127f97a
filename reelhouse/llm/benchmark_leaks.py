"""Find benchmark items in a corpus, also when some characters were changed.

Windows of texts and items go through a random walk: at every step the walk
writes down the character under it and, by a fixed random choice for the step
and the character, stays or moves on.  After an edit two walks soon fall into
step again, so a small edit distance becomes a small Hamming distance between
the walks.  Locality-sensitive hashing samples a few steps of the walk,
several times over; windows that agree in all steps of a sample are
candidates.  The exact edit distance between the item and the text around
the window then decides.  Items are searched in groups of like length, each
with a walk that fits its items; very short items are compared with every
place of the texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import slices
from reelhouse.llm.shingles import WORD_BYTES

STEPS = 64  # of a walk, which covers about half as many characters
SAMPLES = 20
SAMPLE_STEPS = 16
SHORT = 16  # items of fewer bytes have too few steps for a walk to tell them apart
FILTER_BITS = 22
CACHED = 4096  # windows walked together, so that their keys stay in the processor's cache
PIECE = 4  # bytes; with more than a fifth edited, no piece need be left

_random = np.random.default_rng(7)
MOVES = _random.integers(0, 2, (STEPS, 256), np.uint8).astype(np.int32)
# A key is the sum of a random number for its sample and one for each character met at a step.
FIRST = _random.integers(0, 1 << 64, (SAMPLES, 1), np.uint64)
VALUES = _random.integers(0, 1 << 64, (STEPS, 256), np.uint64)


def plain_bytes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The texts in lower case with one space for everything between words, joined, and where each starts."""
    coded = [b" " + t.lower().encode() + b"\n" for t in texts]
    data = np.frombuffer(b"".join(coded), np.uint8)
    word = WORD_BYTES[data]
    kept = word | np.r_[True, word[:-1]]
    begins = np.cumsum([0, *map(len, coded)])
    kept[begins[:-1]] = True
    return np.where(word, data, 32).astype(np.uint8)[kept], np.r_[0, np.cumsum(kept)][begins]


def sampled_steps(steps: int) -> list[np.ndarray]:
    """The steps that each sample looks at."""
    random = np.random.default_rng(11)
    return [np.sort(random.choice(steps, min(SAMPLE_STEPS, steps), replace=False)) for _ in range(SAMPLES)]


def walk_keys(data: np.ndarray, starts: np.ndarray, steps: int) -> np.ndarray:
    """For each sample and each window start, the hash of the characters met at the sample's steps."""
    users: dict[int, list[int]] = {}
    for i, sample in enumerate(sampled_steps(steps)):
        for step in sample.tolist():
            users.setdefault(step, []).append(i)
    padded = np.concatenate([data, np.zeros(steps + 1, np.uint8)])
    keys = np.zeros((SAMPLES, len(starts)), np.uint64)
    for begin in range(0, len(starts), CACHED):
        at, part = starts[begin : begin + CACHED].astype(np.int64), np.repeat(FIRST, min(CACHED, len(starts) - begin), axis=1)
        for step in range(max(users) + 1):
            met = padded[at]
            if step in users:
                value = VALUES[step][met]
                for i in users[step]:
                    part[i] += value
            at += MOVES[step][met]
        keys[:, begin : begin + CACHED] = part
    return keys


def word_starts(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero((data[1:] != 32) & (data[:-1] == 32)) + 1


@dataclass
class Items:
    """Walks of benchmark items of like length: sorted keys with the item and offset of each window."""

    ids: list[int]
    texts: list[bytes]
    steps: int
    keys: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    known: np.ndarray


def walked(ids: list[int], texts: list[bytes], steps: int) -> Items:
    found = []
    for i, text in enumerate(texts):
        data = np.frombuffer(b" " + text, np.uint8)
        starts = word_starts(data)
        starts = starts[(starts == 1) | (starts <= len(data) - steps // 2)]
        keys = walk_keys(data, starts, steps)
        found.append((keys.ravel(), np.full(keys.size, i), np.tile(starts - 1, SAMPLES)))
    keys, item, offset = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(keys, kind="stable")
    known = np.zeros(1 << FILTER_BITS, bool)
    known[keys >> np.uint64(64 - FILTER_BITS)] = True
    return Items(ids, texts, steps, keys[order], item[order], offset[order], known)


def prepared(rows: list[tuple[int, str]]) -> tuple[list[Items], list[tuple[int, bytes]]]:
    """The items that have any word: walks for each group of like length, and the short ones as they are."""
    groups: dict[int, list[tuple[int, bytes]]] = {}
    for item_id, text in rows:
        data, _ = plain_bytes([text])
        if plain := data.tobytes().strip():
            steps = min(STEPS, 1 << (len(plain).bit_length() - 1))
            groups.setdefault(steps if len(plain) >= SHORT else 0, []).append((item_id, plain))
    short = groups.pop(0, [])
    return [walked([i for i, _ in g], [t for _, t in g], steps) for steps, g in sorted(groups.items())], short


def nearest_distance(item: bytes, text: bytes) -> int:
    """The least edit distance between ``item`` and any part of ``text``, all rows of a column at once as bits."""
    if item in text:
        return 0
    masks: dict[int, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    rises, falls, distance = full, 0, len(item)
    least = distance
    for c in text:
        same = masks.get(c, 0)
        level = (((same & rises) + rises) ^ rises) | same | falls
        up, down = falls | (full & ~(level | rises)), rises & level
        distance += bool(up & top) - bool(down & top)
        least = min(least, distance)
        up, down = (up << 1) & full, (down << 1) & full
        rises, falls = down | (full & ~((same | falls) | up)), up & (same | falls)
    return least


def may_hold(part: bytes, item: bytes, allowed: int) -> bool:
    """Whether ``part`` holds as many pieces of ``item`` as ``allowed`` edits must leave whole.

    An edit touches one of the separate pieces at most, so no part within
    that distance is turned away.
    """
    pieces = [item[i : i + PIECE] for i in range(0, len(item) - PIECE + 1, PIECE)]
    return sum(p in part for p in pieces) >= len(pieces) - allowed


def short_leaks(data: np.ndarray, begins: np.ndarray, item: bytes, least: float) -> Iterator[tuple[int, int]]:
    """(text number, edit distance) of every text that holds a short item.

    Works through the item letter by letter, for all places of the texts at
    once: the distance of its first letters to the best part that ends there.
    """
    raw, allowed = data.tobytes(), int((1 - least) * len(item) + 1e-9)
    if allowed:
        place = np.arange(len(data) + 1, dtype=np.int32)
        row = np.zeros(len(data) + 1, np.int32)
        for i, letter in enumerate(item, 1):
            step = np.minimum(row[1:], row[:-1] - (data == letter)) + 1
            row = np.minimum.accumulate(np.r_[np.int32(i), step] - place) + place
        ends = np.flatnonzero(row[1:] <= allowed)
    else:
        ends = np.array([m.end() - 1 for m in re.finditer(re.escape(item), raw)], np.int64)
    for doc in np.unique(np.searchsorted(begins, ends, "right") - 1).tolist():
        own = ends[np.searchsorted(ends, begins[doc]) : np.searchsorted(ends, begins[doc + 1])]
        best = len(item)
        for end in own.tolist():
            best = min(best, nearest_distance(item, raw[max(begins[doc], end + 1 - len(item) - allowed) : end + 1]))
            if not best:
                break
        if best <= allowed:
            yield doc, best


def leaks_in(data: np.ndarray, begins: np.ndarray, items: Items, least: float) -> Iterator[tuple[int, int, int]]:
    """(text number, item number, edit distance) of every item found in every text."""
    starts = word_starts(data)
    keys = walk_keys(data, starts, items.steps)
    window = np.flatnonzero(items.known[keys >> np.uint64(64 - FILTER_BITS)])
    first = np.searchsorted(items.keys, keys.flat[window], "left")
    count = np.searchsorted(items.keys, keys.flat[window], "right") - first
    match = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
    # Windows of one occurrence point to about the same place.
    place = (np.repeat(starts[window % max(len(starts), 1)], count) - items.offset[match]) // 16
    candidates = np.unique(np.stack([items.item[match], place], axis=1), axis=0)
    raw, found = data.tobytes(), set()
    for i, place in candidates.tolist():
        item = items.texts[i]
        slack = 16 + int(len(item) * (1 - least)) + 1
        doc = int(np.searchsorted(begins, min(max(place * 16 + len(item) // 2, 0), len(raw) - 1), "right")) - 1
        if (doc, i) in found:
            continue
        part = raw[max(begins[doc], place * 16 - slack) : min(begins[doc + 1], place * 16 + len(item) + slack)]
        if not may_hold(part, item, int((1 - least) * len(item) + 1e-9)):
            continue
        distance = nearest_distance(item, part)
        if distance <= (1 - least) * len(item):
            found.add((doc, i))
            yield doc, i, distance


def all_leaks(texts: list[str], groups: list[Items], short: list[tuple[int, bytes]], least: float) -> Iterator[tuple[int, int, int, float]]:
    """(text number, item id, edit distance, similarity) of all items in all texts."""
    data, begins = plain_bytes(texts)
    for items in groups:
        for doc, i, distance in leaks_in(data, begins, items, least):
            yield doc, items.ids[i], distance, 1 - distance / len(items.texts[i])
    for item_id, item in short:
        for doc, distance in short_leaks(data, begins, item, least):
            yield doc, item_id, distance, 1 - distance / len(item)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_col: str = "text", least: float = 0.8, block: int = 10_000,
) -> DataFrame:
    """(doc_id, item_id, distance, similarity) for every document that holds a benchmark item.

    An item is held if some part of the document is within an edit distance
    of ``1 - least`` times the item's length, both in lower case and with
    single spaces for everything between words.  Null or empty texts hold
    nothing, and items without a word are held by nothing.  Items are taken
    in blocks of ``block``, each sent to all tasks and compared with all
    documents.  Repeated items and documents give repeated rows.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, distance long, similarity double"
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = benchmark.where(F.col(item_col).isNotNull()).select(F.col(item_id_col).cast("long"), item_col).toLocalIterator()
    result = spark.createDataFrame([], schema)
    while part := [(r[0], r[1]) for r in islice(rows, block)]:
        if any(items := prepared(part)):
            shared = spark.sparkContext.broadcast(items)

            def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
                groups, short = shared.value
                for batch in batches:
                    texts, ids = batch["text"].tolist(), batch["doc_id"].tolist()
                    found = [
                        (ids[a + doc], *rest)
                        for a, b in slices([len(t) for t in texts]) for doc, *rest in all_leaks(texts[a:b], groups, short, least)
                    ]
                    yield pd.DataFrame(found, columns=["doc_id", "item_id", "distance", "similarity"])

            result = result.union(source.mapInPandas(search, schema))
    return result
