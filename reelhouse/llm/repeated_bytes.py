"""Remove every long byte string that stands earlier in the corpus.

Texts are parsed into overlapping phrases at places that their content alone
decides: the start with the least rolling hash among those inside a string
triggers a phrase, so equal strings are parsed alike wherever they stand.  A
phrase carries along the bytes that any string starting in it covers, and so
no string reaches beyond its phrase.  Spark sorts the parse by phrase and
place in the corpus.  All but the first occurrence of a phrase repeat it as a
whole; those that a task meets itself it marks before anything is shuffled, so
a phrase that fills much of the corpus sends a few rows from each task.  Where
different phrases share a trigger, as at the edges of copied passages, the
suffixes of those phrases' first occurrences are sorted as well, down to the
length that counts, and all but the first of equal ones repeat.  For
repetitive corpora the first occurrences are a small dictionary.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.batches import mixed, slices
from reelhouse.llm.shingles import BASE, powers
from reelhouse.operators.numbering import consecutive_ids
from reelhouse.session import ensure_checkpoint_dir

TRIGGER = 32  # bytes under the rolling hash


class Rolling:
    """Hashes of any stretch of some joined texts."""

    def __init__(self, coded: list[bytes]):
        data = np.frombuffer(b"".join(coded), np.uint8)
        up, self.down = powers(len(data) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * up[: len(data)], dtype=np.uint64)])

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[begin]) * self.down[begin] + (end - begin).astype(np.uint64) * np.uint64(BASE))


def least_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every i, the place of the least of ``hashes[i : i + width]``, the first of equals."""
    ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        ranked = np.minimum(ranked[:-span], ranked[span:])
        span *= 2
    if span < width:
        ranked = np.minimum(ranked[: len(ranked) - (width - span)], ranked[width - span :])
    return (ranked & np.uint64(0xFFFFFFFF)).astype(np.int64)


def phrases(coded: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Text number, trigger hash, phrase hash, first start and number of starts of every phrase."""
    sizes = np.array([len(c) for c in coded])
    begins = np.cumsum(sizes) - sizes
    if sizes.sum() < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.uint64, np.int64, np.int64))
    rolling = Rolling(coded)
    at = np.arange(sizes.sum() - TRIGGER + 1)
    triggers = rolling.of(at, at + TRIGGER)
    place = least_places(triggers, length - TRIGGER + 1)
    starts = np.maximum(sizes - length + 1, 0)  # how many strings of the length each text has
    doc = np.repeat(np.arange(len(coded)), starts)
    start = np.arange(len(doc)) + np.repeat(begins - (np.cumsum(starts) - starts), starts)
    place = place[start]
    first = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (doc[1:] != doc[:-1])]) if len(doc) else doc
    count = np.diff(np.r_[first, len(doc)])
    doc, begin = doc[first], start[first]
    return doc, triggers[place[first]], rolling.of(begin, begin + count - 1 + length), begin - begins[doc], count


def met_before(trigger: np.ndarray, phrase: np.ndarray, key: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which of some phrases repeat an earlier one among them."""
    order = np.lexsort((place, key, phrase, trigger))
    fresh = np.r_[True, (np.diff(trigger[order].view(np.int64)) != 0) | (np.diff(phrase[order].view(np.int64)) != 0)][: len(order)]
    first = order[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
    known = np.empty(len(order), bool)
    known[order] = (key[order] != key[first]) | (place[order] != place[first])
    return known


def _parse(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        coded = [t.encode() for t in batch["text"]]
        keys = batch["key"].to_numpy()
        for a, b in slices([len(c) for c in coded]):
            doc, trigger, phrase, begin, count = phrases(coded[a:b], length)
            key, place = keys[a:b][doc], begin * 1024 + count
            known = met_before(trigger, phrase, key, place)
            # What is known to repeat has its place inverted.  It is not compared again, so it need not go where its phrase is gathered.
            trigger, phrase = np.where(known, mixed(key.astype(np.uint64) + place.astype(np.uint64)), trigger), np.where(known, np.uint64(0), phrase)
            yield pd.DataFrame({"trigger": trigger.view(np.int64), "phrase": phrase.view(np.int64), "key": key, "place": np.where(known, ~place, place)})


def _varying(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """The marked phrases that repeat in part at most: trigger, place and bytes."""
    for batch in batches:
        found = []
        for key, text, marks in zip(batch["key"], batch["text"], batch["marks"], strict=True):
            places = np.asarray([] if marks is None else marks, np.int64)
            places = places[places % 2 == 0] // 2
            if len(places):
                data = text.encode()
                at = np.arange(len(data) - TRIGGER + 1)
                hashes = Rolling([data]).of(at, at + TRIGGER)
                begin, count = places // 1024, places % 1024
                triggers = hashes[least_places(hashes, length - TRIGGER + 1)[begin]].view(np.int64)
                for trigger, first, n in zip(triggers.tolist(), begin.tolist(), count.tolist(), strict=True):
                    found.append((trigger, key, first, data[first : first + n - 1 + length]))
        yield pd.DataFrame(found, columns=["trigger", "key", "begin", "phrase"])


def _digest(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, marks, more in zip(batch["text"], batch["marks"], batch["more"], strict=True):
            data = text.encode()
            whole = np.asarray([] if marks is None else marks, np.int64)
            whole = whole[whole % 2 == 1] // 2
            single = np.asarray([] if more is None else more, np.int64)
            if not len(whole) and not len(single):
                rows.append((len(data), 0, 0, hashlib.sha256(data).hexdigest(), text))
                continue
            begin = np.concatenate([whole // 1024, single])
            end = np.concatenate([whole // 1024 + whole % 1024 - 1, single]) + length
            depth = np.bincount(begin, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1)
            gone = np.cumsum(depth)[: len(data)] > 0
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            rows.append((len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
        out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
        yield pd.concat([batch[["doc_id"]].reset_index(drop=True), out], axis=1)


def later_than_first(df: DataFrame, by: list[str], order: list[str]) -> Column:
    return F.rank().over(Window.partitionBy(*by).orderBy(*order)) > 1


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """Every row's id and what is left of its text without strings of ``length`` bytes that start earlier.

    Earlier means a smaller id, or an earlier start in the same text; strings
    are judged on the whole texts, not on what is left of them.  Columns:
    ``n_bytes`` of the text as UTF-8, ``n_removed`` bytes in ``n_spans`` runs,
    ``kept_sha256`` of the bytes left, and these as text in ``kept``, without
    characters that lost some of their bytes.  A null text counts as empty.
    Rows with a null id come before all others, in an order of their own.
    Rows that repeat an id and its text count as one document; other texts
    under an id are documents of their own, in an order of their own.
    """
    if not TRIGGER < length < 1024:
        raise ValueError(f"length must lie between {TRIGGER} and 1024 bytes")
    ensure_checkpoint_dir(docs.sparkSession)
    source = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).withColumn("key", F.coalesce("doc_id", F.shiftrightunsigned(F.xxhash64("text"), 2) - F.lit((1 << 63) - 1)))
    texts = source.select("doc_id", F.xxhash64("text").alias("hash")).distinct()
    if not texts.dropna().groupBy("doc_id").count().where("count > 1").isEmpty():
        order = [F.col("doc_id").asc_nulls_first(), F.col("hash").asc()]
        keys = consecutive_ids(texts, order, "key").select(F.col("doc_id").alias("_id"), F.col("hash").alias("_hash"), "key")
        same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
        source = source.drop("key").join(keys, same).select("doc_id", "text", "key")
    parse = source.select("key", "text").mapInPandas(lambda b: _parse(b, length), "trigger long, phrase long, key long, place long")
    shared = Window.partitionBy("trigger")
    judged = parse.select(
        "key", F.greatest("place", F.bitwise_not("place")).alias("place"), ((F.col("place") < 0) | later_than_first(parse, ["trigger", "phrase"], ["key", "place"])).alias("repeats"),
        (F.min("phrase").over(shared) != F.max("phrase").over(shared)).alias("varies"),
    ).where("repeats OR varies")
    # A mark is a phrase's place, and in its last bit whether all of it repeats.
    marks = judged.groupBy("key").agg(F.collect_list(F.col("place") * 2 + F.col("repeats").cast("long")).alias("marks")).checkpoint()
    marked = source.join(marks, "key", "left")
    # With all of its columns the join is the same as the one at the end, so texts are shuffled only once for both.
    varying = marked.mapInPandas(lambda b: _varying(b, length), "trigger long, key long, begin long, phrase binary")
    # Phrases travel as they are and unfold into their suffixes where they arrive.
    suffixes = varying.repartition("trigger").select(
        "trigger", "key", "begin", "phrase", F.explode(F.sequence(F.lit(0), F.length("phrase") - length)).alias("offset")
    ).select("trigger", "key", (F.col("begin") + F.col("offset")).alias("start"), F.xxhash64(F.substring("phrase", F.col("offset") + 1, F.lit(length))).alias("suffix"))
    more = (
        suffixes.select("key", "start", later_than_first(suffixes, ["trigger", "suffix"], ["key", "start"]).alias("repeats")).where("repeats")
        .groupBy("key").agg(F.collect_list("start").alias("more"))
    )
    return marked.join(more, "key", "left").select("doc_id", "text", "marks", "more").mapInPandas(
        lambda b: _digest(b, length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string"
    )
