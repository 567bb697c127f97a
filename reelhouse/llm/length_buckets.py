"""Pack documents into batches of similar length with the least padding.

The histogram of all sequence lengths is gathered first.  Dynamic programming
over it finds the bucket boundaries that waste the fewest padding tokens for
a given number of buckets.  Inside each bucket, sequences are numbered and
cut into batches that fill a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import ensure_checkpoint_dir

# Runs of letters and digits, and single other marks: about what a tokenizer splits first.
TOKENS = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]"


def token_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(TOKENS)), F.lit(0))


def best_boundaries(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """The upper bounds of at most ``buckets`` buckets that need the least padding.

    ``lengths`` ascend.  ``least[j]`` is the padding of the first j lengths in
    the buckets so far; the best start of a last bucket never moves back as j
    grows, so each layer is filled by halving.
    """
    size = np.asarray(lengths, float)
    number = np.concatenate([[0], np.cumsum(np.asarray(counts, float))])
    total = np.concatenate([[0], np.cumsum(size * np.asarray(counts, float))])
    n = len(lengths)
    padding = lambda i, j: size[j - 1] * (number[j] - number[i]) - (total[j] - total[i])
    least = np.concatenate([[0.0], [padding(0, j) for j in range(1, n + 1)]])
    starts = [np.zeros(n + 1, int)]
    for _ in range(1, min(buckets, n)):
        fresh, start = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        fresh[0] = 0.0
        todo = [(1, n, 0, n - 1)]
        while todo:
            low, high, first, last = todo.pop()
            if low > high:
                continue
            j = (low + high) // 2
            i = np.arange(first, min(last, j - 1) + 1)
            cost = least[i] + padding(i, j)
            k = int(cost.argmin())
            fresh[j], start[j] = cost[k], i[k]
            todo += [(low, j - 1, first, int(i[k])), (j + 1, high, int(i[k]), last)]
        least = fresh
        starts.append(start)
    bounds, j = [], n
    for start in reversed(starts):
        if j:
            bounds.append(lengths[j - 1])
            j = int(start[j])
    return bounds[::-1]


def pack(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: Column | None = None,
    longest: int = 4096,
    budget: int = 65_536,
    buckets: int = 16,
) -> DataFrame:
    """Where every piece of every document goes: one row for each piece.

    A document longer than ``longest`` tokens is cut into pieces of that
    length and a rest.  ``padded`` is the length of the piece's bucket, and a
    batch is ``batch`` inside that bucket; its pieces, padded, fit into
    ``budget`` tokens.  Only the last batch of a bucket may have room left.
    ``length`` counts the tokens of a row and by default counts words and
    marks of the text.  Null and empty texts have no tokens, and one empty
    piece in a bucket of length 0 or more.  Repeated rows are packed as often
    as they occur.
    """
    if budget < longest:
        raise ValueError("a batch must hold at least one piece of the greatest length")
    ensure_checkpoint_dir(docs.sparkSession)
    tokens = length if length is not None else token_count(F.col(text_col))
    pieces = (
        docs.select(F.col(id_col).alias("doc_id"), F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"))
        .select("doc_id", "tokens", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.lit(0), F.ceil(F.col("tokens") / longest) - 1))).alias("piece"))
        .select("doc_id", "piece", (F.col("piece") * longest).alias("first_token"), F.least(F.col("tokens") - F.col("piece") * longest, F.lit(longest)).alias("n_tokens"))
        .checkpoint()
    )
    # At most ``longest`` + 1 different lengths come back, whatever the number of documents.
    histogram = sorted(pieces.groupBy("n_tokens").count().collect())
    bounds = best_boundaries([r["n_tokens"] for r in histogram], [r["count"] for r in histogram], buckets)
    total = sum(r["count"] for r in histogram)
    groups = 1 + total // 50_000  # a bucket is numbered in so many parts, however full it is
    padded = F.expr(f"filter(array({', '.join(f'{b}L' for b in bounds) or '0L'}), b -> b >= n_tokens)[0]")
    placed = pieces.select("*", padded.alias("padded"), F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).alias("part"))
    before = (
        placed.groupBy("padded", "part").count()
        .select("padded", "part", (F.sum("count").over(Window.partitionBy("padded").orderBy("part")) - F.col("count")).alias("before"))
    )
    place = F.row_number().over(Window.partitionBy("padded", "part").orderBy("doc_id", "piece")) - 1
    room = F.floor(F.lit(budget) / F.greatest(F.col("padded"), F.lit(1)))
    return (
        placed.withColumn("place", place).join(before, ["padded", "part"])
        .select("doc_id", "piece", "first_token", "n_tokens", "padded", F.floor((F.col("before") + F.col("place")) / room).alias("batch"))
    )
