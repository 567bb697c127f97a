"""Report jobs over the films table, the genre links and the ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import films as fl
from reelhouse.operators import genres as g
from reelhouse.operators import reports as rp
from reelhouse.plans import sql
from reelhouse.plans.common import catalogue_years, films_table, inputs, links, ratings_table, tokens

_FILMS = sql.with_ctes(sql.FIRST_SUCCESS, sql.MOVIES, sql.RATINGS)
_GENRES = sql.with_ctes(sql.TOKENS, sql.GENRES, sql.BRIDGE, sql.RATINGS)


def join_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a films row and a rating of the same film."""
    src = inputs(spark, data_dir)
    return rp.join_movie_ratings(films_table(src, ["director"]), ratings_table(src))


JOIN_MOVIE_RATINGS_SQL = _FILMS + """
SELECT m.movie_id, m.title, m.release_year, m.director, r.user_id, r.rating, r.timestamp
FROM movies m JOIN ratings r ON m.movie_id = r.movie_id
"""


def join_genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating fanned out to its film's genres over the whole catalogue."""
    src = inputs(spark, data_dir)
    toks = tokens(src)
    dim = g.genre_dimension(toks)
    return rp.join_genre_ratings(g.movie_genres_bridge(toks, dim), dim, ratings_table(src))


JOIN_GENRE_RATINGS_SQL = _GENRES + """
SELECT g.genre_id, g.genre_name, mg.movie_id, r.user_id, r.rating, r.timestamp
FROM genres g JOIN movie_genres mg ON g.genre_id = mg.genre_id JOIN ratings r ON mg.movie_id = r.movie_id
"""


def movie_rating_stats(spark: SparkSession, data_dir: str, min_ratings: int = 5) -> DataFrame:
    """Mean and count of ratings per enriched film with enough ratings."""
    src = inputs(spark, data_dir)
    return rp.movie_rating_stats(films_table(src, []), ratings_table(src), min_ratings)


def top_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched film with the highest rounded mean among films with five ratings or more."""
    src = inputs(spark, data_dir)
    return rp.top_movie(rp.movie_rating_stats(films_table(src, []), ratings_table(src), 5))


def genre_rating_stats(spark: SparkSession, data_dir: str, min_ratings: int = 50) -> DataFrame:
    """Mean and count of ratings per genre name with enough ratings."""
    src = inputs(spark, data_dir)
    return rp.genre_rating_stats(links(src), ratings_table(src), min_ratings)


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five genres with the highest rounded mean among genres with fifty ratings or more."""
    src = inputs(spark, data_dir)
    return rp.top_genres(rp.genre_rating_stats(links(src), ratings_table(src), 50), 5)


def director_movie_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films rows per known director text."""
    return rp.director_movie_counts(films_table(inputs(spark, data_dir), ["director"]))


def top_director(spark: SparkSession, data_dir: str) -> DataFrame:
    """The director text with the most films rows."""
    return rp.top_director(rp.director_movie_counts(films_table(inputs(spark, data_dir), ["director"])))


def ratings_by_year(spark: SparkSession, data_dir: str, min_movies: int = 10) -> DataFrame:
    """Per release year with ten rated films or more: rounded mean, rated films, ratings."""
    src = inputs(spark, data_dir)
    return rp.ratings_by_year(films_table(src, []), ratings_table(src), min_movies)


def director_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known director of looked-up films: rated films, ratings and rounded mean."""
    src = inputs(spark, data_dir)
    return rp.director_rating_stats(films_table(src, ["director"]), ratings_table(src))


DIRECTOR_RATING_STATS_SQL = _FILMS + """
SELECT m.director, count(DISTINCT m.movie_id) AS movie_count, count(r.rating) AS rating_count,
       round(avg(r.rating), 1) AS average_rating
FROM movies m JOIN ratings r ON m.movie_id = r.movie_id
WHERE m.director IS NOT NULL AND m.director <> 'N/A'
GROUP BY m.director HAVING count(r.rating) >= 1
"""


def genre_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded mean and count of ratings per genre and release year over the whole catalogue."""
    src = inputs(spark, data_dir)
    toks = tokens(src, carry_year=True).withColumnRenamed("movieId", "movie_id")
    return rp.genre_year_stats(toks, ratings_table(src))


GENRE_YEAR_STATS_SQL = sql.with_ctes(sql.TOKENS, sql.RATINGS) + """
SELECT t.genre_name, t.release_year, round(avg(r.rating), 1) AS average_rating, count(r.rating) AS total_ratings
FROM tokens t JOIN ratings r ON t.movieId = r.movie_id
GROUP BY t.genre_name, t.release_year
"""


def top_movies_per_genre(spark: SparkSession, data_dir: str, k: int = 10, min_ratings: int = 5) -> DataFrame:
    """The best-rated films of every genre, ranked by rounded mean rating."""
    src = inputs(spark, data_dir)
    return rp.top_movies_per_genre(links(src), ratings_table(src), k, min_ratings)


TOP_MOVIES_PER_GENRE_SQL = sql.with_ctes(sql.TOKENS, sql.RATINGS) + """
SELECT genre_name, CAST(rank AS INTEGER) AS rank, movie_id, average_rating, rating_count FROM (
    SELECT genre_name, movie_id, average_rating, rating_count,
           row_number() OVER (PARTITION BY genre_name ORDER BY average_rating DESC, movie_id) AS rank
    FROM (
        SELECT t.genre_name, t.movieId AS movie_id, round(avg(r.rating), 1) AS average_rating,
               count(r.rating) AS rating_count
        FROM tokens t JOIN ratings r ON t.movieId = r.movie_id
        GROUP BY t.genre_name, t.movieId HAVING count(r.rating) >= 5
    )
) WHERE rank <= 10
"""


def unenriched_rated_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated films missing from the films table, with their rating rows and the reason."""
    src = inputs(spark, data_dir)
    return rp.unenriched_rated_films(
        src.ratings(), catalogue_years(src), films_table(src, []), fl.film_lookup_state(src.cache())
    )


UNENRICHED_RATED_FILMS_SQL = sql.with_ctes(sql.FIRST_SUCCESS, sql.MOVIES) + f"""
, lines AS (SELECT movieId, bool_or({sql.year('title')} IS NOT NULL) AS dated FROM movie_catalog GROUP BY movieId)
, state AS (SELECT movieId, bool_or(status = 'success') AS has_success FROM lookup_cache GROUP BY movieId)
SELECT r.movieId, count(*) AS rating_rows,
       CASE WHEN any_value(l.movieId) IS NULL THEN 'not_in_catalogue'
            WHEN NOT any_value(l.dated) THEN 'no_year'
            WHEN any_value(s.has_success) = false THEN 'failed'
            ELSE 'pending' END AS state
FROM user_ratings r LEFT JOIN lines l ON r.movieId = l.movieId LEFT JOIN state s ON r.movieId = s.movieId
WHERE r.movieId NOT IN (SELECT movie_id FROM movies)
GROUP BY r.movieId
"""


def box_office_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year of looked-up films: box-office coverage, total and mean in dollars."""
    return rp.box_office_by_year(films_table(inputs(spark, data_dir), ["box_office"]))


BOX_OFFICE_BY_YEAR_SQL = sql.with_ctes(sql.FIRST_SUCCESS, sql.MOVIES) + """
, films AS (
    SELECT DISTINCT movie_id, release_year,
           CASE WHEN regexp_matches(replace(replace(box_office, '$', ''), ',', ''), '^[0-9]+$')
                THEN TRY_CAST(replace(replace(box_office, '$', ''), ',', '') AS BIGINT) END AS usd
    FROM movies
)
SELECT release_year, count(*) AS films, count(usd) AS with_box_office, CAST(sum(usd) AS BIGINT) AS total_box_office_usd,
       sum(usd) / nullif(count(usd), 0) AS average_box_office_usd
FROM films GROUP BY release_year
"""


def runtime_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: looked-up films, those stating runtime minutes, and their mean runtime."""
    src = inputs(spark, data_dir)
    return rp.runtime_by_genre(links(src), films_table(src, ["runtime_minutes"]))


RUNTIME_BY_GENRE_SQL = sql.with_ctes(sql.FIRST_SUCCESS, sql.MOVIES, sql.TOKENS) + """
, films AS (
    SELECT DISTINCT movie_id,
           CASE WHEN regexp_matches(runtime_minutes, '^[0-9]+ min$')
                THEN TRY_CAST(regexp_extract(runtime_minutes, '^([0-9]+) min$', 1) AS INTEGER) END AS runtime_min
    FROM movies
)
SELECT p.genre_name, count(*) AS films, count(f.runtime_min) AS with_runtime, avg(f.runtime_min) AS average_runtime_min
FROM (SELECT DISTINCT genre_name, movieId AS movie_id FROM tokens) p JOIN films f ON p.movie_id = f.movie_id
GROUP BY p.genre_name
"""


def external_score_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre, how far the raters' film scores agree with the two looked-up external scores."""
    src = inputs(spark, data_dir)
    return rp.external_score_agreement(films_table(src, ["metascore", "imdb_rating"]), links(src), ratings_table(src))


def genre_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre and calendar year of rating: how much and how well the genre was rated."""
    src = inputs(spark, data_dir)
    return rp.genre_rating_trend(links(src), ratings_table(src))


GENRE_RATING_TREND_SQL = sql.with_ctes(sql.TOKENS, sql.RATINGS) + """
SELECT t.genre_name, CAST(year(make_timestamp(r.timestamp * 1000000)) AS INTEGER) AS rating_year,
       round(avg(r.rating), 1) AS average_rating, count(r.rating) AS total_ratings
FROM tokens t JOIN ratings r ON t.movieId = r.movie_id
GROUP BY 1, 2 HAVING count(r.rating) > 0
"""


def rating_recency_by_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated film, ratings in the last 30 and 365 days before the newest event, to spot rising films."""
    ratings = inputs(spark, data_dir).ratings()
    newest = ratings.agg(F.max("timestamp")).first()[0]
    return rp.rating_recency_by_film(ratings, int(newest or 0))


RATING_RECENCY_BY_FILM_SQL = """
SELECT movieId, count(*) AS rows,
       count(*) FILTER (WHERE timestamp > (SELECT max(timestamp) FROM user_ratings) - 30 * 86400) AS last_30_days,
       count(*) FILTER (WHERE timestamp > (SELECT max(timestamp) FROM user_ratings) - 365 * 86400) AS last_365_days
FROM user_ratings GROUP BY movieId
"""


def director_name_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The director report per single name, with co-director lists split."""
    src = inputs(spark, data_dir)
    return rp.director_name_stats(films_table(src, ["director"]), ratings_table(src))


DIRECTOR_NAME_STATS_SQL = _FILMS + """
SELECT n.director_name, count(*) AS movie_count, coalesce(sum(t.n), 0) AS rating_count,
       round(sum(t.s) / nullif(coalesce(sum(t.n), 0), 0), 1) AS average_rating
FROM (
    SELECT movie_id, trim(unnest(string_split(director, ', '))) AS director_name
    FROM movies WHERE director IS NOT NULL AND director <> 'N/A'
) n
LEFT JOIN (
    SELECT movie_id, count(rating) AS n, sum(rating) AS s FROM ratings GROUP BY movie_id
) t ON n.movie_id = t.movie_id
WHERE n.director_name <> ''
GROUP BY n.director_name
"""
