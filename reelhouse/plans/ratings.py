"""Ratings jobs: the ratings table, per-film and per-user aggregates, checks and ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import ratings as r
from reelhouse.plans.common import inputs, ratings_table
from reelhouse.session import work_area


def conform_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings table: every delivered event with renamed ids."""
    return ratings_table(inputs(spark, data_dir))


CONFORM_RATINGS_SQL = "SELECT userId AS user_id, movieId AS movie_id, rating, timestamp FROM user_ratings"


def film_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated film id: rows, rated rows, sum, mean and distinct users."""
    return r.film_rating_summary(inputs(spark, data_dir).ratings())


FILM_RATING_SUMMARY_SQL = """
SELECT movieId, count(*) AS rows, count(rating) AS rating_count, coalesce(sum(rating), 0) AS rating_sum,
       sum(rating) / nullif(count(rating), 0) AS average_rating, count(DISTINCT userId) AS users
FROM user_ratings GROUP BY movieId
"""


def film_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated film id: how many ratings of each half-star value, null and off-scale ones apart."""
    return r.film_rating_distribution(inputs(spark, data_dir).ratings())


def user_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rater: rows, rated rows, films, mean rating, first and last rating time."""
    return r.user_activity_stats(inputs(spark, data_dir).ratings())


USER_ACTIVITY_STATS_SQL = """
SELECT userId, count(*) AS rows, count(rating) AS rated, count(DISTINCT movieId) AS films,
       avg(rating) AS average_rating, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM user_ratings GROUP BY userId
"""


def rating_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct users per delivered rating value."""
    return r.rating_value_histogram(inputs(spark, data_dir).ratings())


RATING_VALUE_HISTOGRAM_SQL = """
SELECT rating, count(*) AS n, count(DISTINCT userId) AS users FROM user_ratings GROUP BY rating
"""


def duplicate_rating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating events delivered more than once, with their number of copies."""
    return r.duplicate_rating_events(inputs(spark, data_dir).ratings())


DUPLICATE_RATING_EVENTS_SQL = """
SELECT userId, movieId, rating, timestamp, count(*) AS n
FROM user_ratings GROUP BY ALL HAVING count(*) > 1
"""


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating event with its quarantine reason; valid and rejected rows are stored apart.

    The rows without a reason go to ``table=validated`` and those with one to
    ``table=quarantine`` under a new folder.  Each table is written by a job of
    its own: one job for both would have to sort all rows by table in memory.
    The returned rows are read back from the two stored tables.
    """
    src = inputs(spark, data_dir)
    checked = r.validate_ratings(src.ratings(), src.catalogue())
    out = work_area(spark, "rating-checks")
    for table, rows in (("validated", checked.where("reason IS NULL")), ("quarantine", checked.where("reason IS NOT NULL"))):
        rows.write.mode("errorifexists").parquet(f"{out}/table={table}")
    return spark.read.schema(checked.schema).parquet(out).select(*checked.columns)


VALIDATE_RATINGS_SQL = """
SELECT userId, movieId, rating, timestamp,
       CASE WHEN rating IS NULL THEN 'null_rating'
            WHEN rating < 0.5 OR rating > 5.0 OR (rating - 0.5) / 0.5 <> floor((rating - 0.5) / 0.5) OR isnan(rating)
                 THEN 'off_scale'
            WHEN timestamp IS NULL THEN 'null_timestamp'
            WHEN movieId NOT IN (SELECT movieId FROM movie_catalog) THEN 'unknown_movie' END AS reason
FROM user_ratings
"""


def assign_rating_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ratings-table row with a consecutive surrogate id over the whole table."""
    return r.assign_rating_ids(ratings_table(inputs(spark, data_dir)))


ASSIGN_RATING_IDS_SQL = """
SELECT row_number() OVER (ORDER BY timestamp NULLS FIRST, userId NULLS FIRST, movieId NULLS FIRST,
                                   rating NULLS FIRST) AS rating_id,
       userId AS user_id, movieId AS movie_id, rating, timestamp
FROM user_ratings
"""


def approx_distinct_raters_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters of every rated film."""
    return r.approx_distinct_raters(inputs(spark, data_dir).ratings())
