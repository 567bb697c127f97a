"""Rank documents by the words they share with each of many short texts.

Words weigh more the fewer documents hold them, and count less in long
documents.  A task scores its documents word by word, the rarest first.  A
document gets an accumulator when a word of the item is met in it.  Once all
words that are left could together not lift a new document to the k-th best
score, no more accumulators are made, and the left words only complete the
scores of documents that can still be among the best.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import slices
from reelhouse.llm.ranking import FOUND, LOWEST, Best, query_blocks, ranked

BLOCK = 1000  # items that one pass over the documents answers
SLICE = 8_000_000  # characters that a task scores at a time

# Bytes of UTF-8 text that belong to words: ASCII letters in lower case, digits, and all that is not ASCII.
WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

DOCUMENTS, ALL_WORDS = -1, -2  # rows of the counts that belong to no word


def words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(WORDS).split() if text else []


class Postings:
    """Which known words stand in each of some texts, and how often, ordered by word."""

    def __init__(self, texts: list[str | None], known: dict[bytes, int]):
        self.lengths, doc, word, times = [], [], [], []
        for i, text in enumerate(texts):
            found = words(text)
            counts = Counter(map(known.get, found))
            counts.pop(None, None)
            self.lengths.append(len(found))
            doc += [i] * len(counts)
            word += counts.keys()
            times += counts.values()
        word = np.array(word, np.int64)
        order = np.argsort(word, kind="stable")
        self.doc, self.times = np.array(doc, np.int64)[order], np.array(times, np.int64)[order]
        self.start = np.searchsorted(word[order], np.arange(len(known) + 1))


def weight(n_docs: int, n_holding: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n_holding + 1)))


class Items:
    """A block of items, their words, and for each item its words with their repeats, the rarest first."""

    def __init__(self, texts: list[str | None]):
        counts = [Counter(words(t)) for t in texts]
        self.known = {w: i for i, w in enumerate(sorted(set().union(*counts)))}
        self.words = [{self.known[w]: n for w, n in c.items()} for c in counts]

    def weigh(self, holding: dict[int, int]) -> None:
        self.n_docs, self.n_words = holding.get(DOCUMENTS, 0), holding.get(ALL_WORDS, 0)
        self.weights = np.array([weight(self.n_docs, holding.get(i, 0)) for i in range(len(self.known))], np.int64)
        self.words = [sorted(w.items(), key=lambda x: (holding.get(x[0], 0), x[0])) for w in self.words]

    def scores(self, postings: Postings) -> np.ndarray:
        """What each posting adds to its document's score."""
        size = np.array([75 + 25 * n * self.n_docs // max(self.n_words, 1) for n in postings.lengths], np.int64)
        parts = 1_000_000_000 * postings.times // (1000 * postings.times + 12 * size[postings.doc])
        return np.repeat(self.weights, np.diff(postings.start)) * parts


def accumulated(
    item: list[tuple[int, int]], postings: Postings, scores: np.ndarray, most: np.ndarray, least: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Documents that can be among the ``k`` best of an item, and their whole scores.

    ``most`` is the highest score that each word adds to any of the documents,
    ``least`` a score that the item's k best documents are known to reach.
    """
    total = np.zeros(len(postings.lengths), np.int64)
    left = np.cumsum([most[w] * n for w, n in item[::-1]], dtype=np.int64)[::-1]  # from each word on
    place = 0
    for place, (word, n) in enumerate(item):
        if left[place] < total.max() and len(total) >= k:
            least = max(least, int(np.partition(total, -k)[-k]))
        if left[place] < least:
            break
        part = slice(postings.start[word], postings.start[word + 1])
        total[postings.doc[part]] += n * scores[part]
    else:
        place = len(item)
    docs = np.flatnonzero((total > 0) & (total + (left[place] if place < len(item) else 0) >= least))
    total = total[docs]
    for word, n in item[place:]:
        part = slice(postings.start[word], postings.start[word + 1])
        holding = postings.doc[part]
        if len(holding) and len(docs):
            at = np.minimum(np.searchsorted(holding, docs), len(holding) - 1)
            total += np.where(holding[at] == docs, n * scores[part][at], 0)
    return docs, total


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", block: int = BLOCK,
) -> DataFrame:
    """For each item the ``k`` documents with the highest scores above 0: item_id, rank, doc_id and score.

    Equal scores are ordered by ascending id.  An item or document without a
    word, such as a null or empty text, has no results.  Documents with a null
    id are left out.  Repeated documents and repeated items count as rows of
    their own.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = spark.createDataFrame([], f"item_id {items.schema[item_col].dataType.simpleString()}, {FOUND}")
    asked = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))
    for number, queries in enumerate(query_blocks(asked, block)):
        wanted = Items([q["text"] for q in queries])
        known = spark.sparkContext.broadcast(wanted.known)

        def count(batches: Iterator[pd.DataFrame], known=known) -> Iterator[pd.DataFrame]:
            holding, n_docs, n_words = np.zeros(len(known.value), np.int64), 0, 0
            for batch in batches:
                for a, b in slices(batch["text"].str.len().fillna(0).astype(int).tolist(), SLICE):
                    postings = Postings(batch["text"].iloc[a:b].tolist(), known.value)
                    holding += np.diff(postings.start)
                    n_docs += sum(n > 0 for n in postings.lengths)
                    n_words += sum(postings.lengths)
            held = np.flatnonzero(holding)
            yield pd.DataFrame({"word": [DOCUMENTS, ALL_WORDS, *held], "n": [n_docs, n_words, *holding[held]]})

        counts = texts.mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
        wanted.weigh({r["word"]: r["n"] for r in counts.collect()})  # as many rows as the block has words
        shared = spark.sparkContext.broadcast(wanted)

        def score(batches: Iterator[pd.DataFrame], number=number, shared=shared) -> Iterator[pd.DataFrame]:
            wanted = shared.value
            best = Best(np.full(len(wanted.words), LOWEST), k)
            for batch in batches:
                for a, b in slices(batch["text"].str.len().fillna(0).astype(int).tolist(), SLICE):
                    ids = batch["id"].to_numpy()[a:b]
                    postings = Postings(batch["text"].iloc[a:b].tolist(), wanted.known)
                    scores = wanted.scores(postings)
                    most = np.array([scores[i:j].max(initial=0) for i, j in zip(postings.start, postings.start[1:])], np.int64)
                    hits = [accumulated(w, postings, scores, most, best.least[i], k) for i, w in enumerate(wanted.words)]
                    query = np.repeat(np.arange(len(hits)), [len(h[0]) for h in hits])
                    place, total = (np.concatenate([h[i] for h in hits]) for i in (0, 1))
                    reached = (total > 0) & (total >= best.least[query])
                    best.add(query[reached], ids[place[reached]], total[reached])
            yield pd.DataFrame({"block": number, "nth": best.query, "found": best.ids, "score": best.score})

        names = spark.createDataFrame(
            [(q["item_id"], number, i) for i, q in enumerate(queries)], found.select("item_id", "block", "nth").schema
        )
        part = texts.mapInPandas(score, FOUND).join(F.broadcast(names), ["block", "nth"])
        found = found.unionByName(part)
    return ranked(found, k).select("item_id", "rank", F.col("found").alias("doc_id"), "score")
