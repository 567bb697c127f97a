"""The film reports on small made-up tables, with results worked out by hand."""

from __future__ import annotations

import pytest

from reelhouse import schemas
from reelhouse.operators import reports as rp
from reelhouse.plans import enrichment

FILMS = [  # Film 1 stands on two catalogue lines; film 5 has no rating, film 6 no year.
    (1, "One (2001)", 2001, "Ada", 80, 8.0), (1, "One again (2001)", 2001, "Ada", 80, 8.0), (2, "Two (2001)", 2001, "Bo", 60, 6.0),
    (3, "Three (2002)", 2002, "Bo", None, 7.0), (4, "Four (2002)", 2002, "N/A", 50, None), (5, "Five (2002)", 2002, None, 50, 5.0),
    (6, "Six", None, "Ada, Bo", 50, 5.0),
]
RATED = {1: [5.0, 4.0, None], 2: [4.5, 4.5], 3: [2.0, 2.5], 4: [3.0], 6: [1.0, 1.0], 9: [5.0, 5.0]}


@pytest.fixture(scope="module")
def tables(spark):
    movies = spark.createDataFrame(FILMS, "movie_id long, title string, release_year int, director string, metascore int, imdb_rating double")
    ratings = spark.createDataFrame(
        [(i, film, r, 100) for film, rs in RATED.items() for i, r in enumerate(rs)], "user_id long, movie_id long, rating double, timestamp long")
    links = spark.createDataFrame([(1, "Drama"), (1, "Drama"), (2, "Drama"), (3, "War"), (9, "War")], "movie_id long, genre_name string")
    return movies, ratings, links


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_film_report_ranks_by_mean_then_id(tables):
    movies, ratings, _ = tables
    stats = rp.movie_rating_stats(movies, ratings, min_ratings=2)
    assert rows(stats) == [(1, "One (2001)", 4.5, 2), (1, "One again (2001)", 4.5, 2), (2, "Two (2001)", 4.5, 2), (3, "Three (2002)", 2.3, 2), (6, "Six", 1.0, 2)]
    assert rows(rp.top_movie(stats)) == [("One (2001)", 4.5, 2)]


def test_genre_report_counts_repeated_links(tables):
    _, ratings, links = tables
    stats = rp.genre_rating_stats(links, ratings, min_ratings=4)
    assert rows(stats) == [("Drama", 4.5, 6), ("War", 3.6, 4)]
    assert rows(rp.top_genres(stats, 1)) == [("Drama", 4.5, 6)]


def test_director_report_takes_the_first_name_of_a_tie(tables):
    counts = rp.director_movie_counts(tables[0])
    assert rows(counts) == [("Ada", 2), ("Ada, Bo", 1), ("Bo", 2)]
    assert rows(rp.top_director(counts)) == [("Ada", 2)]


def test_year_report_counts_films_once_and_their_ratings_per_line(tables):
    movies, ratings, _ = tables
    assert rows(rp.ratings_by_year(movies, ratings, min_movies=2)) == [(2001, 4.5, 2, 6), (2002, 2.5, 2, 3)]


def test_every_line_of_a_film_meets_all_its_ratings(tables):
    movies, ratings, _ = tables
    assert rp.join_movie_ratings(movies, ratings).count() == 3 * 2 + 2 + 2 + 1 + 2


def test_external_scores(tables):
    movies, ratings, links = tables
    ratings = ratings.where("movie_id <> 2").union(ratings.selectExpr("user_id", "2", "4.0", "timestamp").limit(2))
    got = {(r["source"], r["genre_name"]): tuple(r)[2:] for r in rp.external_score_agreement(movies, links, ratings, 2).collect()}
    assert got[("imdb_rating", "Drama")] == pytest.approx((2, 85.0, 70.0, 1.0))
    assert got[("imdb_rating", "War")] == (1, 45.0, 70.0, None)
    assert set(got) == {("imdb_rating", "Drama"), ("imdb_rating", "War"), ("metascore", "Drama")}


def test_films_that_only_failed_are_asked_once_more(spark, tmp_path):
    """Made-up log: film 1 failed, film 2 failed and then succeeded, film 3 was never asked, film 4 failed."""
    spark.createDataFrame([(i, f"Film {i} (2001)", "Drama", i) for i in (1, 2, 3, 4)], schemas.CATALOGUE).write.parquet(f"{tmp_path}/movie_catalog.parquet")
    spark.createDataFrame([("Film 1", 2001, 200, '{"Response":"True","Director":"Ada"}')], schemas.RESPONSES).write.parquet(f"{tmp_path}/lookup_responses.parquet")
    spark.createDataFrame([(1, "failed", 1, 0), (2, "failed", 1, 1), (2, "success", 2, 2), (4, "failed", 2, 3)],
                          "movieId long, status string, run_id long, src_order long").write.parquet(f"{tmp_path}/lookup_cache.parquet")
    got = enrichment.failed_lookup_retry_run(spark, str(tmp_path), budget=1).select("movieId", "status", "director", "run_id")
    assert rows(got) == [(1, "success", "Ada", 3), (4, "failed", None, 4)]
