"""The hash tree, the vector search and the word search against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import lexical_search, queries, vector_search

DOCS = "doc_id long, text string, lang string, source string, n_chars int, tree string, steps int, place int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, text=None) -> str:
    text = row[1] if text is None else text
    parts = (row[0], row[3], row[2], row[4], text)
    return sha("".join("-" if p is None else f"{len(str(p).encode())}:{p}" for p in parts))


def grown(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``digests``, and for each its (before, after) digests level by level."""
    proofs, owners = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(i, min(i + 8, len(digests))) for i in range(0, len(digests), 8)]
        for run in runs:
            for i in run:
                for owner in owners[i]:
                    proofs[owner].append(("".join(digests[j] for j in run if j < i), "".join(digests[j] for j in run if j > i)))
        owners = [[o for i in run for o in owners[i]] for run in runs]
        digests = [sha("".join(digests[i] for i in run)) for run in runs]
    return digests[0], proofs


def expected_manifest(rows) -> Counter:
    key = lambda r: (r[2] is not None, (r[2] or "").encode())
    groups = [sorted(g, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for _, g in itertools.groupby(sorted(rows, key=key), key)]
    trees = [grown([leaf(r) for r in g]) for g in groups]
    root, upper = grown([t[0] for t in trees])
    out = []
    for group, (subroot, proofs), above in zip(groups, trees, upper, strict=True):
        for row, proof in zip(group, proofs, strict=True):
            steps = proof + above
            text = row[1]
            if text and row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0:
                text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
            folded = leaf(row, text)
            for before, after in steps:
                folded = sha(before + folded + after)
            out.append((row[0], leaf(row), subroot, root, sha("".join(b + a for b, a in steps)), folded, folded == root))
    return Counter(out)


@pytest.mark.parametrize("n", [0, 1, 9, 700])
def test_manifest_matches_a_tree_built_by_hand(spark, tmp_path, n):
    pick = random.Random(n)
    langs = ["en"] * 9 + ["é", None, "z"]
    rows = [(i * 7, pick.choice(["Some Text", "ÄÖ small", "", None, "UPPER\n"]), pick.choice(langs), pick.choice(["a", None]), i, "x", 1, 2) for i in range(n)]
    if n > 1:
        rows += [(5000, "Alone", "only", "s", None, None, None, None), rows[3], rows[3], (None, "No Id", "en", "s", 3, None, None, None)]
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.document_manifest(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, found)) == (expected_manifest(rows) if rows else Counter())


def expected_products(rows, k: int) -> set:
    sound = [(i, [math.floor(256 * x) for x in v]) for i, v, *_ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for q, a in sound:
        if q % 50 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in sound if i != q)
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("spread", [0.1, 3.0, 4000.0])
def test_nearest_vectors_match_all_products(spark, spread):
    pick = np.random.default_rng(7)
    vectors = pick.normal(size=(900, 12)) * np.exp(pick.normal(size=(900, 1))) * spread * np.linspace(2, 0.1, 12)
    vectors[200:500] = vectors[100]  # a vector that a third of the rows repeat
    rows = [(i, [float(np.float32(x)) for x in v], "x") for i, v in enumerate(vectors)]
    rows += [(1000, None, "x"), (1050, [1.0, None], "x"), (1100, [float("nan")] * 12, "x"), (1150, [1.0, 2.0], "x"), (1200, [], "x"), (None, [1.0] * 12, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string").repartition(5)
    for block in (7, 10_000):
        found = vector_search.highest_products(table, F.col("vec_id") % 50 == 0, block=block)
        assert found.columns == ["query_id", "rank", "vec_id", "score"]
        assert {tuple(r) for r in found.collect()} == expected_products(rows, 5)


def test_vector_search_without_enough_rows(spark):
    schema = "vec_id long, embedding array<float>"
    search = lambda rows: [tuple(r) for r in vector_search.highest_products(spark.createDataFrame(rows, schema), F.col("vec_id") % 50 == 0).collect()]
    assert search([]) == search([(1, [1.0])]) == search([(50, [1.0])]) == []
    assert search([(50, [1.0]), (3, [0.5])]) == [(50, 1, 3, 256 * 128)]


def expected_ranks(docs, items, k: int) -> Counter:
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = [(i, Counter(terms(t))) for i, t, *_ in docs if i is not None and terms(t)]
    n_docs, n_words = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = Counter()
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 75 + 25 * c.total() * n_docs // n_words
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m))
                for t in terms(text) if t in c
            )
            if score > 0:
                scores.append((-score, i))
        out.update((item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1))
    return out


@pytest.mark.parametrize("chars", [300, 8_000_000])
def test_ranked_documents_match_all_scores(spark, monkeypatch, chars):
    monkeypatch.setattr(lexical_search, "SLICE", chars)
    pick = random.Random(3)
    vocabulary = ["".join(pick.choices("abcdé1", k=pick.randint(1, 4))) for _ in range(150)]
    text = lambda n: " ".join(vocabulary[min(int(pick.expovariate(0.04)), 149)] for _ in range(n))
    docs = [(i, text(pick.randint(0, 60)).replace("a ", "A-"), "x") for i in range(300)]
    docs += [(400 + i, docs[5][1], "x") for i in range(30)] + [(500, None, "x"), (501, "?!", "x"), (502, text(4000), "x"), docs[7], (None, text(9), "x")]
    items = [(i, text(12)) for i in range(25)] + [(30, None), (31, ""), (32, "nowhere"), (33, docs[5][1]), (34, "b B b"), (None, text(3)), (3, text(5))]
    table = spark.createDataFrame(docs, "doc_id long, text string, score string").repartition(4)
    for block in (6, 1000):
        found = lexical_search.rank_documents(table, spark.createDataFrame(items, "item_id long, text string"), block=block)
        assert Counter(map(tuple, found.collect())) == expected_ranks(docs, items, 20)


def test_word_search_over_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert lexical_search.rank_documents(docs, some).collect() == lexical_search.rank_documents(some.withColumnRenamed("item_id", "doc_id"), items).collect() == []
