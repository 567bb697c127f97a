"""The film tables, audits and counts over a tiny catalogue made up for the tests, with results worked out by hand."""

from __future__ import annotations

from collections import Counter

import pytest

from reelhouse import schemas
from reelhouse.plans import catalogue, enrichment, quality, ratings, reports, warehouse_jobs

CATALOGUE = [
    (10, "Stay (2001)", "Drama|Comedy|Drama", 0),
    (20, "Go (1999) ", "drama||Comedy", 1),  # the space after the year hides it
    (10, "Stay (2002)", " Comedy", 2),  # the same film on a second line
    (30, "Wait (2003)", "(no genres listed)", 3),
    (40, None, None, 4),
    (50, "Run (2004)", "Drama|(no genres listed)|Übel", 5),
    (60, "Sit (2005)", "", 6),
]
PAYLOAD = [None] * 8


def row(film, status, payload, run, order):
    return (film, f"title {film}", 1900, status, *payload, run, order)


CACHE = [
    row(10, "success", ["tt2", "B", "later", "$1", "url", "90 min", 50, 7.5], 2, 1),
    row(10, "failed", PAYLOAD, 1, 0),
    row(10, "success", ["tt1", "N/A", "plot", "$1,234,567", "N/A", "81 min", 51, 7.0], 1, 9),
    row(20, "success", ["tt1", "A", "N/A", "$12.3M", "url", "1 h 30 min", None, None], 1, 5),
    row(30, "failed", PAYLOAD, 1, 6),
    row(99, "success", [None, "C", None, "N/A", None, " 5 min", None, None], 3, 7),
    row(98, "success", ["tt9", "C", None, "$", None, "007 min", None, None], 3, 8),
]
RATINGS = [
    (1, 10, 4.0, 100), (1, 10, 4.0, 100), (2, 10, None, None), (2, 50, 9.0, 5), (3, 77, 1.0, 6), (4, 20, 2.0, None), (5, 30, 3.0, 7),
]
RESPONSES = [
    ("Run", 2004, 200, '{"Response":"True","imdbID":"tt5","Metascore":"71.5","imdbRating":"6.1","Director":"N/A"}'),
    ("Sit", 2005, 200, '{"Response":true}'),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("films"))
    for name, rows, schema in (
        ("movie_catalog", CATALOGUE, schemas.CATALOGUE), ("lookup_cache", CACHE, schemas.CACHE),
        ("user_ratings", RATINGS, schemas.RATINGS), ("lookup_responses", RESPONSES, schemas.RESPONSES),
    ):
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{root}/{name}.parquet")
    return root


def rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


TOKENS = [
    (0, 10, 1, "Drama"), (0, 10, 2, "Comedy"), (0, 10, 3, "Drama"), (1, 20, 1, "drama"), (1, 20, 3, "Comedy"), (2, 10, 1, " Comedy"),
    (5, 50, 1, "Drama"), (5, 50, 3, "Übel"),
]
GENRES = {" Comedy": 1, "Comedy": 2, "Drama": 3, "drama": 4, "Übel": 5}


def test_genre_tokens_keep_their_text_and_place(spark, folder):
    assert rows(catalogue.explode_genres(spark, folder)) == Counter(TOKENS)


def test_genres_are_numbered_by_code_point(spark, folder):
    assert rows(catalogue.genre_dimension(spark, folder)) == Counter((n, name) for name, n in GENRES.items())


def test_every_token_links_film_and_genre(spark, folder):
    assert rows(catalogue.movie_genres_bridge(spark, folder)) == Counter((film, GENRES[name]) for _, film, _, name in TOKENS)


def test_ratings_meet_every_genre_of_their_film(spark, folder):
    expected = Counter((GENRES[name], name, film, user, stars, at) for _, film, _, name in TOKENS for user, rated, stars, at in RATINGS if rated == film)
    assert rows(reports.join_genre_ratings(spark, folder)) == expected and expected[(3, "Drama", 10, 1, 4.0, 100)] == 4


def test_films_take_title_and_year_from_the_catalogue(spark, folder):
    found = ("tt1", None, "plot", "$1,234,567", None, "81 min", 51, 7.0)
    assert rows(warehouse_jobs.enriched_movies(spark, folder)) == Counter([
        (10, "Stay (2001)", 2001, *found), (10, "Stay (2002)", 2002, *found),
        (20, "Go (1999) ", None, "tt1", "A", None, "$12.3M", "url", "1 h 30 min", None, None),
    ])


def test_ratings_are_renamed_and_all_kept(spark, folder):
    found = ratings.conform_ratings(spark, folder)
    assert found.columns == ["user_id", "movie_id", "rating", "timestamp"] and rows(found) == Counter(RATINGS)


@pytest.mark.parametrize(("budget", "attempted", "succeeded"), [(1000, 2, 1), (1, 1, 1), (0, 0, 0), (-1, 0, 0)])
def test_counts_of_a_run(spark, folder, budget, attempted, succeeded):
    found = enrichment.enrichment_run_counts(spark, folder, budget).collect()
    assert [tuple(r) for r in found] == [(7, 2, attempted, succeeded, 7 + attempted)]


def test_audits_by_hand(spark, folder):
    assert rows(quality.audit_unique_keys(spark, folder)) == Counter(
        [("movies", "movie_id", "10", 2), ("movies", "imdb_id", "tt1", 3), ("movie_genres", "movie_id,genre_id", "10,3", 2)])
    nulls = {(table, column): 0 for table, column in schemas.REQUIRED_COLUMNS} | {("ratings", "rating"): 1, ("ratings", "timestamp"): 2}
    assert rows(quality.audit_not_null(spark, folder)) == Counter((*key, n) for key, n in nulls.items())
    assert rows(quality.audit_foreign_keys(spark, folder)) == Counter([
        ("movie_genres.movie_id", "movies.movie_id", 2), ("movie_genres.genre_id", "genres.genre_id", 0), ("ratings.movie_id", "movies.movie_id", 3)])
