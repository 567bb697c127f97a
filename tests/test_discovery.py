"""Recommendations, similar films, duplicate films, near titles and rater groups, on rows made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
import regex

from reelhouse import schemas
from reelhouse.operators import coordinated, duplicate_films, films, title_match
from reelhouse.operators.components import connected_groups


def test_a_long_chain_is_one_group(spark):
    ids = list(range(1000))
    random.Random(1).shuffle(ids)
    links = [*zip(ids, ids[1:]), (2000, 2001), (2001, 2000), (5, 5), (3000, 3000)]
    found = {r["id"]: r["group_id"] for r in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1000), 0), 2000: 2000, 2001: 2000}
    assert connected_groups(spark.createDataFrame([], "a long, b long")).collect() == []


def test_ids_of_one_film_share_their_ratings(spark):
    lines = [(5, "A (2000)", None, 0), (3, "a (2000)", None, 1), (9, "A  (2000)", None, 2), (9, "B (2001)", None, 3), (4, "B (2001)", None, 4),
             (7, "A", None, 5), (8, None, None, 6)]
    log = [(5, "x", "tt1"), (3, "x", "tt1"), (8, "x", "N/A"), (7, "x", "N/A"), (100, "x", "tt1")]
    ratings = [(1, 3, 4.0, 1), (2, 4, 1.0, 1), (1, 5, 3.0, 1), (1, 9, None, 1), (3, 8, None, 1), (1, 100, 5.0, 1)]
    successes = films.first_success_per_film(
        spark.createDataFrame([(i, t, 2000, "success", imdb, *[None] * 7, 1, n) for n, (i, t, imdb) in enumerate(log)], schemas.CACHE)
    )
    found = duplicate_films.resolve_duplicate_films(
        spark.createDataFrame(lines, schemas.CATALOGUE), successes, spark.createDataFrame(ratings, schemas.RATINGS)
    )
    one = (3, 4, 3, 8 / 3)
    assert {r["movieId"]: tuple(r)[1:] for r in found.collect()} == {3: one, 4: one, 5: one, 9: one, 7: (7, 1, 0, None), 8: (8, 1, 0, None)}


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_near_titles_match_all_pairs(spark, most):
    pick = random.Random(most)
    title = lambda: "".join(pick.choices("aé 漢", k=pick.randint(0, 9)))
    asked, titles = ([(title(), pick.choice([1, 2])) for _ in range(120)] for _ in range(2))
    table = lambda rows: spark.createDataFrame(rows, "title string, year int")
    found = title_match.similar_titles(table(asked), table(titles), most).collect()
    expected = {(a, y, b, distance(a, b)) for a, y in asked for b, z in titles if y == z and distance(a, b) <= most}
    assert len(found) == len(expected) and {(r["title"], r["year"], r["provider_title"], r["distance"]) for r in found} == expected


def test_titles_with_one_common_beginning_hardly_meet(spark):
    pick = random.Random(7)
    names = {"The " + "".join(pick.choices("abcdefghijklmnopqrst", k=8)) for _ in range(300)}
    titles = spark.createDataFrame([(name, 2000) for name in names], "title string, year int")
    met = title_match.pairs_to_compare(titles, titles, 2)
    assert len(names) <= met.distinct().count() < 10 * len(names)  # of 90,000 pairs


def test_titles_and_years_that_are_missing_match_nothing(spark):
    rows = [("Alien", 1979), ("Alien", 1979), ("", 1979), (None, 1979), ("Alien", None), (None, None)]
    titles = spark.createDataFrame(rows, "title string, year int")
    assert {tuple(r) for r in title_match.similar_titles(titles, titles).collect()} == {("Alien", 1979, "Alien", 0), ("", 1979, "", 0)}


def test_raters_who_rate_together_form_a_group(spark):
    rows = [(user, film, 5.0, film * 10_000 + late) for user, late in ((1, 0), (2, 600), (3, 1200), (4, 1801)) for film in (1, 2, 3)]
    rows += [(5, film, 1.0, film * 10_000) for film in range(1, 8)]  # shares three films, of seven
    rows += [(6, 1, 1.0, 10_000), (7, 1, 1.0, None)]
    found = coordinated.coordinated_rating_groups(spark.createDataFrame(rows, schemas.RATINGS)).collect()
    assert {tuple(r) for r in found} == {(1, 1, 3), (2, 1, 3), (3, 1, 3)}


def test_events_of_raters_are_read_and_shuffled_once(spark, monkeypatch, tmp_path):
    rows = [(user, film, 5.0, film * 10_000) for user in (1, 2) for film in (1, 2, 3)] * 2
    rows += [(None, 1, 5.0, 10_000), (3, None, 5.0, 10_000), (4, 1, None, None)]
    spark.createDataFrame(rows, schemas.RATINGS).write.parquet(f"{tmp_path}/ratings")
    met, shared = [], coordinated._shared_films
    monkeypatch.setattr(coordinated, "_shared_films", lambda events, window: met.append(shared(events, window)) or met[-1])
    found = coordinated.coordinated_rating_groups(spark.read.parquet(f"{tmp_path}/ratings")).collect()
    assert {tuple(r) for r in found} == {(1, 1, 2), (2, 1, 2)}
    assert [tuple(r) for r in met[0].collect()] == [(1, 2, 3, 3, 3)]
    plan = met[0]._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan") == 1


def plots_by_hand(films, k):
    """The same lists from all pairs, rounded to nine decimals."""
    texts = {f: Counter(w.lower() for w in regex.findall(r"\p{L}+", plot)) for f, plot in films if plot is not None}
    held = Counter(w for words in texts.values() for w in words)
    weights = {f: {w: n * math.log(len(texts) / held[w]) for w, n in words.items()} for f, words in texts.items()}
    lengths = {f: math.sqrt(sum(x * x for x in words.values())) for f, words in weights.items()}
    found = {}
    for a, words in weights.items():
        near = [(-round(sum(x * other.get(w, 0) for w, x in words.items()) / (lengths[a] * lengths[b]), 9), b)
                for b, other in weights.items() if b != a and lengths[a] * lengths[b] > 0]
        found |= {(a, n): (b, -s) for n, (s, b) in enumerate(sorted(near)[:k], 1) if s < 0}
    return found
