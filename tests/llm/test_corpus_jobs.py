"""Repeated strings, near duplicates, leaks, fingerprints and packing against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import random

import corpus_pipeline
from reelhouse.llm import benchmark_leaks, fingerprints, length_buckets, near_duplicates, repeated_bytes

SCHEMA = "doc_id long, text string, key string"


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgé", k=pick.randint(2, 8))) for _ in range(words))


def test_repeated_strings_match_brute_force(spark):
    shared = prose(1, 40)
    texts = [prose(2, 60) + shared, shared[30:] + prose(3, 20), "a" * 350, prose(4, 30) + shared[:150] + shared[60:], None, "", prose(2, 60) + shared]
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)]
    found = {r["doc_id"]: r for r in repeated_bytes.remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA)).collect()}
    seen: set[bytes] = set()
    for i, text, _ in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for s in range(len(data) - 99):
            if data[s : s + 100] in seen:
                gone[s : s + 100] = [True] * 100
            seen.add(data[s : s + 100])
        kept = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        runs = sum(1 for g, _ in itertools.groupby(gone) if g)
        assert (found[i]["n_bytes"], found[i]["n_removed"], found[i]["n_spans"], found[i]["kept_sha256"]) == (
            len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())


def test_texts_under_one_id_are_documents_of_their_own(spark):
    shared = prose(60, 60)
    texts = [shared + prose(61, 10), prose(62, 400) + shared, "short", prose(62, 400) + shared]
    rows = spark.createDataFrame([(7, t, "x") for t in texts] + [(None, shared, "x"), (9, shared, "x")], SCHEMA)
    found = sorted((r["doc_id"] or 0, r["n_bytes"], r["n_removed"]) for r in repeated_bytes.remove_repeated_bytes(rows).collect())
    size = lambda t: len(t.encode())
    common = size(shared)
    assert [f[:2] for f in found] == sorted([(0, common), (9, common), *((7, size(t)) for t in texts)])
    assert found[0][2] == 0 and found[-1][2] == common and {f[2] for f in found[1:-1]} <= {0, *range(common - 1, common + 3)}


def test_near_duplicates_share_a_class(spark):
    base = prose(5, 300).split()
    near = [*base[:100], "changed", *base[101:]]
    rows = [(7, " ".join(base), ""), (3, " ".join(near), ""), (9, " ".join(base), ""), (4, prose(6, 300), ""), (5, "", ""), (6, None, ""), (None, "odd", "")]
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {7: 3, 3: 3, 9: 3, 4: 4, 5: 5, 6: 5, None: None}


def test_copies_within_a_large_template_group_share_a_class(spark):
    template = prose(400, 300)
    tails = {i: prose(1000 + i, 50).split() for i in range(300)}
    for i in range(100, 130):  # each has an edited copy, and no other text is as near
        tails[i + 50] = ["changed" if place in range(4, 35, 5) else word for place, word in enumerate(tails[i])]
    rows = [(i, f"{template} {' '.join(tail)}", "") for i, tail in tails.items()]
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: i - 50 if 150 <= i < 180 else i for i in tails}


def test_leaks_are_found_after_edits(spark):
    items = [(i, prose(100 + i, 20)) for i in range(5)] + [(9, None), (10, "...")]
    edited = items[0][1].replace("a", "", 2).upper()
    rows = [(1, f"{prose(8, 30)} {items[1][1]} {prose(9, 5)}", ""), (2, f"{prose(10, 8)} {edited}", ""), (3, prose(11, 200), ""), (4, None, "")]
    found = benchmark_leaks.find_leaks(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 1), (2, 0)}


def test_nearest_distance_matches_the_full_table():
    pick = random.Random(1)
    for _ in range(50):
        a, b = (bytes(pick.choices(b"abc", k=pick.randint(1, 12))) for _ in range(2))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        assert benchmark_leaks.nearest_distance(a, b) == min(row)


def test_fingerprints_ignore_order_and_follow_edits(spark):
    parts = [prose(i, 30) for i in range(20, 26)]
    texts = ["\n".join(parts), "\n".join(reversed(parts)), prose(30, 100), "", None]
    found = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)).collect()}
    assert found[0]["fingerprint"] == found[1]["fingerprint"] != found[2]["fingerprint"] and found[0]["near_next"] == 1.0
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        assert found[i]["edited_sha256"] == hashlib.sha256((text[: len(text) - half] + following[:half]).encode()).hexdigest()
    assert found[1]["near_edited"] > 0.3 > found[1]["near_next"]


def test_fingerprints_of_very_long_texts_stay_alike(spark):
    rows = [(1, " ".join(f"word{i}" for i in range(40_000)), ""), (2, "ab " * 200_000, ""), (3, "same " * 80_000, ""), (4, "ab " * 200_000, "")]
    found = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1]["near_edited"] > 0.5 and found[3]["near_edited"] > 0.99


def test_boundaries_need_the_least_padding():
    lengths, counts = [1, 3, 4, 9, 10, 20], [5, 1, 7, 2, 2, 1]
    padding = lambda bounds: sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts, strict=True))
    best = min(padding((*some, 20)) for some in itertools.combinations(lengths[:-1], 2))
    assert padding(length_buckets.best_boundaries(lengths, counts, 3)) == best


def test_packing_places_every_token_once_within_the_budget(spark):
    rows = [(i, prose(i, i * 7 % 90), "") for i in range(80)] + [(200, None, "")]
    placed = length_buckets.pack(spark.createDataFrame(rows, SCHEMA), longest=40, budget=200, buckets=4).collect()
    tokens = {i: len((t or "").split()) for i, t, _ in rows}
    assert {i: sum(r["n_tokens"] for r in placed if r["doc_id"] == i) for i in tokens} == tokens
    batches = {}
    for r in placed:
        batches.setdefault((r["padded"], r["batch"]), []).append(r["n_tokens"])
    assert all(len(b) * padded <= 200 and max(b) <= padded for (padded, _), b in batches.items())


def test_pipeline_runs_over_odd_rows(spark, tmp_path):
    text = prose(40, 120)
    rows = [(i, prose(i + 50, 80), "en", "s") for i in range(6)] + [(20, text, None, "s"), (21, text, "en", None), (22, "12 34", "en", "s"), (23, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, language string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, rows[0][1])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {1, 2, 3, 4, 5, 20}
