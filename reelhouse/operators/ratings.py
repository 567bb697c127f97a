"""Rating event steps: the ratings table, per-film and per-user aggregates, checks and ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.columns import mean
from reelhouse.operators.numbering import consecutive_ids
from reelhouse.operators.skew import join_hot
from reelhouse.session import ensure_checkpoint_dir

RATING_KEY = ["userId", "movieId", "rating", "timestamp"]
FEW_FILMS = 500_000  # up to so many unknown film ids are sent to every task


def conform_ratings(ratings: DataFrame) -> DataFrame:
    """The ratings table: every delivered row, ids renamed, nothing filtered."""
    return ratings.select(
        F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"), "rating", "timestamp"
    )


def film_rating_totals(ratings: DataFrame, film_col: str = "movie_id") -> DataFrame:
    """Per film: all rows, rows with a rating, and their sum (0 if none).

    This is the reusable pre-aggregate of the rating reports.  It is a
    combinable aggregate, so each task reduces its share per film before the
    shuffle and a film holding a large part of all ratings costs one row per
    task, not one row per rating.
    """
    return ratings.groupBy(film_col).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating").alias("n_rated"),
        F.coalesce(F.sum("rating"), F.lit(0.0)).alias("rating_sum"),
    )


def film_rating_summary(ratings: DataFrame) -> DataFrame:
    """Per rated film id: rows, rated rows, rating sum, unrounded mean and distinct users."""
    return (
        ratings.groupBy("movieId")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("rating").alias("rating_count"),
            F.coalesce(F.sum("rating"), F.lit(0.0)).alias("rating_sum"),
            F.count_distinct("userId").alias("users"),
        )
        .select("movieId", "rows", "rating_count", "rating_sum",
                mean(F.col("rating_sum"), F.col("rating_count")).alias("average_rating"), "users")
    )


def user_activity_stats(ratings: DataFrame) -> DataFrame:
    """Per rater: rows, rated rows, distinct films, mean rating and first and last rating time."""
    return ratings.groupBy("userId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("rating").alias("rated"),
        F.count_distinct("movieId").alias("films"),
        F.avg("rating").alias("average_rating"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def rating_value_histogram(ratings: DataFrame) -> DataFrame:
    """Rows and distinct users per delivered rating value, null and off-scale values included."""
    return ratings.groupBy("rating").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("userId").alias("users")
    )


def duplicate_rating_events(ratings: DataFrame) -> DataFrame:
    """Rating rows delivered more than once (all four columns equal, nulls equal)."""
    return ratings.groupBy(*RATING_KEY).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


STARS = [half / 2 for half in range(1, 11)]


def film_rating_distribution(ratings: DataFrame) -> DataFrame:
    """Per rated film id: rows of each half-star value, null ratings and all other values."""
    rating = F.col("rating")
    return ratings.groupBy("movieId").agg(
        *[F.count_if(rating == stars).alias(f"stars_{stars}".replace(".", "_")) for stars in STARS],
        F.count_if(rating.isNull()).alias("null_ratings"),
        F.count_if(rating.isNotNull() & ~rating.isin(STARS)).alias("off_scale"),
    )


def approx_distinct_raters(ratings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct raters per film from a mergeable HLL sketch per film.

    With ``lg_config_k`` 14 the relative standard error is below 1%, and small
    sets are counted exactly because the sketch keeps a list of coupons until
    it fills up.
    """
    sketches = ratings.groupBy("movieId").agg(F.hll_sketch_agg("userId", lg_config_k).alias("_sketch"))
    return sketches.select("movieId", F.hll_sketch_estimate("_sketch").cast("double").alias("raters"))


def validate_ratings(
    ratings: DataFrame,
    catalogue: DataFrame,
    minimum: float = 0.5,
    maximum: float = 5.0,
    step: float = 0.5,
) -> DataFrame:
    """Each delivered rating row with the first rule it breaks, or a null reason.

    Rules in order: null_rating, off_scale (outside the scale or between its
    steps), null_timestamp, unknown_movie (no catalogue line has the id).

    The ids that the catalogue lacks are found among the distinct rated ones.
    They are few, so events need not be shuffled to be compared with them.
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    known = catalogue.select("movieId").distinct().withColumn("_known", F.lit(True))
    unknown = ratings.select("movieId").distinct().join(known, "movieId", "left").where("_known IS NULL")
    unknown = unknown.select("movieId", F.lit(True).alias("_unknown")).checkpoint()
    few = unknown.count() <= FEW_FILMS
    rating = F.col("rating")
    steps = (rating - F.lit(minimum)) / F.lit(step)
    off_scale = (rating < minimum) | (rating > maximum) | (steps != F.floor(steps)) | F.isnan(rating)
    reason = (
        F.when(rating.isNull(), "null_rating")
        .when(off_scale, "off_scale")
        .when(F.col("timestamp").isNull(), "null_timestamp")
        .when(F.col("_unknown") | F.col("movieId").isNull(), "unknown_movie")
    )
    checked = (
        ratings.join(F.broadcast(unknown), "movieId", "left") if few
        else join_hot(ratings, unknown, "movieId", ["userId", "timestamp"], "left")
    )
    return checked.select(*RATING_KEY, reason.alias("reason"))


def assign_rating_ids(ratings: DataFrame) -> DataFrame:
    """Number every ratings-table row 1..n by (timestamp, user_id, movie_id, rating), nulls first."""
    order = [F.col(k).asc_nulls_first() for k in ("timestamp", "user_id", "movie_id", "rating")]
    numbered = consecutive_ids(ratings, order, "rating_id")
    return numbered.select("rating_id", "user_id", "movie_id", "rating", "timestamp")
