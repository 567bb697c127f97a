"""Audit jobs over the warehouse tables as a load without new lookups builds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import quality as q
from reelhouse.plans import sql
from reelhouse.plans.common import built_tables, inputs

_TABLES = sql.with_ctes(sql.FIRST_SUCCESS, sql.MOVIES, sql.TOKENS, sql.GENRES, sql.BRIDGE, sql.RATINGS)


def audit_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values of the declared primary and unique keys."""
    return q.audit_unique_keys(built_tables(inputs(spark, data_dir)))


AUDIT_UNIQUE_KEYS_SQL = _TABLES + """
SELECT 'movies' AS table_name, 'movie_id' AS key_name, CAST(movie_id AS VARCHAR) AS key_value, count(*) AS n
FROM movies WHERE movie_id IS NOT NULL GROUP BY movie_id HAVING count(*) > 1
UNION ALL
SELECT 'movies', 'imdb_id', imdb_id, count(*) FROM movies WHERE imdb_id IS NOT NULL GROUP BY imdb_id HAVING count(*) > 1
UNION ALL
SELECT 'genres', 'genre_id', CAST(genre_id AS VARCHAR), count(*) FROM genres GROUP BY genre_id HAVING count(*) > 1
UNION ALL
SELECT 'genres', 'genre_name', genre_name, count(*) FROM genres GROUP BY genre_name HAVING count(*) > 1
UNION ALL
SELECT 'movie_genres', 'movie_id,genre_id', CAST(movie_id AS VARCHAR) || ',' || CAST(genre_id AS VARCHAR), count(*)
FROM movie_genres GROUP BY movie_id, genre_id HAVING count(*) > 1
"""


def audit_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of the columns the warehouse schema declares required."""
    return q.audit_not_null(built_tables(inputs(spark, data_dir)))


AUDIT_NOT_NULL_SQL = _TABLES + """
SELECT 'movies' AS table_name, 'movie_id' AS column_name, count(*) FILTER (WHERE movie_id IS NULL) AS n FROM movies
UNION ALL SELECT 'movies', 'title', count(*) FILTER (WHERE title IS NULL) FROM movies
UNION ALL SELECT 'genres', 'genre_id', count(*) FILTER (WHERE genre_id IS NULL) FROM genres
UNION ALL SELECT 'genres', 'genre_name', count(*) FILTER (WHERE genre_name IS NULL) FROM genres
UNION ALL SELECT 'movie_genres', 'movie_id', count(*) FILTER (WHERE movie_id IS NULL) FROM movie_genres
UNION ALL SELECT 'movie_genres', 'genre_id', count(*) FILTER (WHERE genre_id IS NULL) FROM movie_genres
UNION ALL SELECT 'ratings', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM ratings
UNION ALL SELECT 'ratings', 'movie_id', count(*) FILTER (WHERE movie_id IS NULL) FROM ratings
UNION ALL SELECT 'ratings', 'rating', count(*) FILTER (WHERE rating IS NULL) FROM ratings
UNION ALL SELECT 'ratings', 'timestamp', count(*) FILTER (WHERE timestamp IS NULL) FROM ratings
"""


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose referenced film or genre is missing from the parent table."""
    return q.audit_foreign_keys(built_tables(inputs(spark, data_dir)))


AUDIT_FOREIGN_KEYS_SQL = _TABLES + """
SELECT 'movie_genres.movie_id' AS child, 'movies.movie_id' AS parent, count(*) AS n
FROM movie_genres WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies)
UNION ALL
SELECT 'movie_genres.genre_id', 'genres.genre_id', count(*)
FROM movie_genres WHERE genre_id IS NOT NULL AND genre_id NOT IN (SELECT genre_id FROM genres)
UNION ALL
SELECT 'ratings.movie_id', 'movies.movie_id', count(*)
FROM ratings WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies)
"""
