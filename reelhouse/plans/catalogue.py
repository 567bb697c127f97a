"""Catalogue jobs: release years, cleaned titles, lookup keys, title checks and genres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import genres as g
from reelhouse.operators import titles as t
from reelhouse.plans import sql
from reelhouse.plans.common import inputs, tokens


def extract_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalogue line with the release year that ends its title."""
    return t.extract_release_year(inputs(spark, data_dir).catalogue())


EXTRACT_RELEASE_YEAR_SQL = f"""
SELECT src_order, movieId, title, {sql.year('title')} AS release_year FROM movie_catalog
"""


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalogue line's title with its year text removed, as stored with lookups."""
    return t.clean_titles(inputs(spark, data_dir).catalogue())


CLEAN_TITLES_SQL = f"""
SELECT src_order, movieId, {sql.year('title')} AS release_year,
       CASE WHEN {sql.year('title')} IS NOT NULL AND {sql.year('title')} <> 0
            THEN replace(title, ' (' || {sql.year_digits('title')} || ')', '') ELSE title END AS title_cleaned
FROM movie_catalog
"""


def lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metadata lookup key of every catalogue line with a year."""
    return t.lookup_requests(inputs(spark, data_dir).catalogue())


LOOKUP_REQUESTS_SQL = f"""
SELECT src_order, movieId, {sql.lookup_title('title')} AS lookup_title, {sql.year('title')} AS lookup_year
FROM movie_catalog WHERE {sql.year('title')} IS NOT NULL
"""


def title_year_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles that look dated but yield no release year."""
    return t.title_year_anomalies(inputs(spark, data_dir).catalogue())


TITLE_YEAR_ANOMALIES_SQL = f"""
SELECT src_order, movieId, title,
       CASE WHEN {sql.year("regexp_replace(title, '\\s+$', '')")} IS NOT NULL THEN 'trailing_whitespace'
            WHEN regexp_matches(title, '\\([0-9]{{4}}-[0-9]{{4}}\\)') THEN 'year_range'
            ELSE 'other' END AS reason
FROM movie_catalog
WHERE title IS NOT NULL AND {sql.year('title')} IS NULL AND regexp_matches(title, '\\([0-9]{{4}}')
"""


def catalogue_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film ids on several catalogue lines and whether those lines disagree."""
    return t.catalogue_duplicate_ids(inputs(spark, data_dir).catalogue())


CATALOGUE_DUPLICATE_IDS_SQL = """
SELECT movieId, count(*) AS lines, count(DISTINCT (title, genres)) AS versions,
       min(src_order) AS first_src_order, max(src_order) AS last_src_order
FROM movie_catalog GROUP BY movieId HAVING count(*) > 1
"""


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per kept genre token of every catalogue line."""
    return g.explode_genres(inputs(spark, data_dir).catalogue())


EXPLODE_GENRES_SQL = sql.with_ctes(sql.TOKENS) + """
SELECT src_order, movieId, CAST(token_position AS INTEGER) AS token_position, genre_name FROM tokens
"""


def genre_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genres table: distinct tokens numbered in code-point order."""
    return g.genre_dimension(tokens(inputs(spark, data_dir)))


GENRE_DIMENSION_SQL = sql.with_ctes(sql.TOKENS, sql.GENRES) + "SELECT genre_id, genre_name FROM genres"


def movie_genres_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The film-genre bridge table over the whole catalogue."""
    toks = tokens(inputs(spark, data_dir))
    return g.movie_genres_bridge(toks, g.genre_dimension(toks))


MOVIE_GENRES_BRIDGE_SQL = sql.with_ctes(sql.TOKENS, sql.GENRES, sql.BRIDGE) + "SELECT movie_id, genre_id FROM movie_genres"
