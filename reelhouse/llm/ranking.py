"""Find the best rows for each of many queries: blocks of queries meet all rows, and tasks keep only their best.

A block of queries has a bounded size, goes to every task, and is answered in
one pass over the table; what leaves a task is at most k rows for a query.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

LOWEST = np.iinfo(np.int64).min

# What tasks report: the query's block and place in it, the row found, and its score.
FOUND = "block int, nth int, found long, score long"


def query_blocks(queries: DataFrame, size: int) -> Iterator[tuple[Row, ...]]:
    """All rows of ``queries`` in blocks of at most ``size`` rows, of which the driver holds one at a time."""
    n = queries.count()
    return itertools.batched(queries.repartition(-(-n // size)).toLocalIterator(), size) if n else iter(())


class Best:
    """The ``k`` rows with the highest scores for each query so far; of equal scores the smaller id is kept."""

    def __init__(self, least: np.ndarray, k: int):
        """``least``: for each query, a score that its k best rows are known to reach."""
        self.k, self.least = k, least.copy()
        self.query, self.ids, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        query, ids, score = (np.concatenate(x) for x in ((self.query, query), (self.ids, ids), (self.score, score)))
        order = np.lexsort((ids, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < self.k
        self.query, self.ids, self.score = query[kept], ids[order][kept], score[order][kept]
        full = rank[kept] == self.k - 1
        self.least[self.query[full]] = np.maximum(self.least[self.query[full]], self.score[full])


def ranked(found: DataFrame, k: int) -> DataFrame:
    """``found`` (see ``FOUND``) cut to each query's ``k`` best rows over all tasks, with their ``rank`` from 1."""
    best_first = Window.partitionBy("block", "nth").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
