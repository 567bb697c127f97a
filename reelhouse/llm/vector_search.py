"""Exact search for the vectors with the highest inner products.

Vectors are rounded down to whole multiples of 1/256.  A task takes them by
descending length, so that a query is finished once its length times that of
the next vectors falls below its k-th best score.  Before a product is
computed in full, its first parts are: all vectors are rotated so that the
first axes carry most of their length, and the product of what is left is at
most the product of the remaining lengths (Cauchy-Schwarz).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.ranking import FOUND, LOWEST, Best, query_blocks, ranked

SCALE = 256
BLOCK = 8192  # queries that one pass over the table answers
LONGEST = 256  # the longest vectors; they give the axes and a first k-th best score for every query
GATHERED = 65_536  # vectors that a task sorts by length at a time
CHUNK = 2048
LARGEST = 2.0**28  # components are held within this range, which keeps scores in 64 bits


def whole(vectors: list | np.ndarray, lengths: np.ndarray, dims: int) -> np.ndarray:
    """Vectors, laid end to end with the given ``lengths``, as rows of ``dims`` whole numbers; missing places are 0."""
    values = np.clip(np.floor(np.asarray(vectors, np.float64) * SCALE), -LARGEST, LARGEST) + 0.0
    if len(lengths) and (lengths == dims).all():
        return values.reshape(-1, dims)
    out = np.zeros((len(lengths), dims))
    column = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    held = column < dims
    out[np.repeat(np.arange(len(lengths)), lengths)[held], column[held]] = values[held]
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` with all of ``b``, exact also where doubles would round."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    longest = np.sqrt((a * a).sum(1).max() * (b * b).sum(1).max())
    return (a @ b.T).astype(np.int64) if longest < 2.0**52 else a.astype(np.int64) @ b.astype(np.int64).T


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """An orthogonal basis as columns, by descending share in the vectors of ``sample``."""
    return np.linalg.eigh(sample.T @ sample)[1][:, ::-1]


def least_of_copies(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` smallest ids of each distinct vector; further copies cannot be among the k best."""
    rows = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.shape[1] * 8))).ravel()
    same = np.unique(rows, return_inverse=True)[1]
    order = np.lexsort((ids, same))
    same = same[order]
    return order[np.arange(len(same)) - np.searchsorted(same, same) < k]


class Block:
    """A block of queries, rotated, with their lengths and the scores they are known to reach."""

    def __init__(self, rows: tuple, longest: list, k: int):
        self.ids, self.k = np.array([r["id"] for r in rows], np.int64), k
        self.dims = max(1, *(len(r["vector"]) for r in rows))
        self.vectors, known = self._matrix(rows), self._matrix(longest)
        self.axes = principal_axes(known)
        self.head = max(1, self.dims // 4)
        self.first, self.rest, self.length = self.rotated(self.vectors)
        scores = products(self.vectors, known)
        scores[self.ids[:, None] == np.array([r["id"] for r in longest], np.int64)] = LOWEST
        self.least = np.sort(scores, axis=1)[:, -k] if len(longest) >= k else np.full(len(rows), LOWEST)

    def _matrix(self, rows) -> np.ndarray:
        values = np.concatenate([np.asarray(r["vector"], np.float64) for r in rows]) if rows else np.zeros(0)
        return whole(values, np.array([len(r["vector"]) for r in rows], np.int64), self.dims)

    def rotated(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first rotated components, the length of the others, and the whole length."""
        first, squares = vectors @ self.axes[:, : self.head], (vectors * vectors).sum(1)
        return first, np.sqrt(np.maximum(squares - (first * first).sum(1), 0)), np.sqrt(squares)

    def search(self, ids: np.ndarray, vectors: np.ndarray, best: Best) -> None:
        kept = least_of_copies(ids, vectors, self.k + 1)  # one of them can be the query itself
        kept = kept[np.argsort(-(vectors[kept] ** 2).sum(1), kind="stable")]
        ids, vectors = ids[kept], vectors[kept]
        first, rest, length = self.rotated(vectors)
        for at in range(0, len(ids), CHUNK):
            part = slice(at, at + CHUNK)
            slack = 1 + 1e-6 * self.length * length[at]  # for rounding in the rotated components
            live = np.flatnonzero(self.length * length[at] + slack >= best.least)
            if not len(live):
                return  # all further vectors are shorter still
            most = self.first[live] @ first[part].T + np.outer(self.rest[live], rest[part])
            possible = most + slack[live, None] >= best.least[live, None]
            live, some = live[possible.any(1)], np.flatnonzero(possible.any(0)) + at
            scores = products(self.vectors[live], vectors[some])
            query, found = np.nonzero((scores >= best.least[live, None]) & (self.ids[live, None] != ids[some]))
            best.add(live[query], ids[some][found], scores[query, found])


def gathered(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of an Arrow stream in groups of about ``GATHERED`` rows."""
    ids, vectors, n = [], [], 0
    for batch in batches:
        column = batch.column(1)
        ids.append(batch.column(0).to_numpy())
        vectors.append(whole(column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy()), dims))
        n += len(batch)
        if n >= GATHERED:
            yield np.concatenate(ids), np.concatenate(vectors)
            ids, vectors, n = [], [], 0
    if n:
        yield np.concatenate(ids), np.concatenate(vectors)


def highest_products(
    vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", block: int = BLOCK
) -> DataFrame:
    """For each row that ``is_query`` holds for, the ``k`` other rows with the highest inner products.

    Gives query_id, rank, vec_id and score, equal scores by ascending id.
    Rows whose id or vector is null, or whose vector holds a null or
    non-finite component, take no part.  A shorter vector counts as filled up
    with zeros, and a component beyond 2**28 / 256 as that value, so that
    scores fit in 64 bits.  Rows that share an id with a query are not found for it;
    otherwise repeated rows are rows of their own, as queries and as results.
    """
    spark = vectors.sparkSession
    unsound = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & ~unsound)
    columns = [F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")]
    rows = sound.select(*columns)
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest = rows.orderBy(length.desc(), "id").limit(LONGEST).collect()
    found = spark.createDataFrame([], f"query_id long, {FOUND}")
    for number, queries in enumerate(query_blocks(sound.where(is_query).select(*columns), block)):
        shared = spark.sparkContext.broadcast(Block(queries, longest, k))

        def search(batches: Iterator[pa.RecordBatch], number=number, shared=shared) -> Iterator[pa.RecordBatch]:
            queries = shared.value
            best = Best(queries.least, k)
            for ids, some in gathered(batches, queries.dims):
                queries.search(ids, some, best)
            yield pa.RecordBatch.from_arrays(
                [queries.ids[best.query], np.full(len(best.query), number, np.int32), best.query.astype(np.int32), best.ids, best.score],
                ["query_id", "block", "nth", "found", "score"],
            )

        found = found.union(rows.mapInArrow(search, found.schema))
    return ranked(found, k).select("query_id", "rank", F.col("found").alias("vec_id"), "score")
