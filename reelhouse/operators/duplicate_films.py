"""Catalogue ids that stand for one film, and their ratings taken together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import titles as t
from reelhouse.functions.columns import mean, missing_to_null
from reelhouse.operators.components import connected_groups, links_through_keys
from reelhouse.operators.ratings import film_rating_totals


def resolve_duplicate_films(catalogue: DataFrame, first_success: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every catalogue id with its film (the least id), the film's ids and its ratings.

    Ids are one film if a chain of equal external ids or equal lookup keys
    (title and year) joins them.
    """
    ids = catalogue.select("movieId").distinct()
    external = first_success.select("movieId", missing_to_null("imdb_id").alias("imdb_id")).join(ids, "movieId", "left_semi")
    keys = catalogue.select("movieId", t.lookup_title("title").alias("title"), t.release_year("title").alias("year"))
    links = links_through_keys(external, "movieId", ["imdb_id"]).union(links_through_keys(keys, "movieId", ["title", "year"]))
    groups = connected_groups(links).select(F.col("id").alias("movieId"), "group_id")
    films = ids.join(groups, "movieId", "left").select("movieId", F.coalesce("group_id", "movieId").alias("film_id"))
    rated = films.join(film_rating_totals(ratings, "movieId"), "movieId", "left")
    combined = rated.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.coalesce(F.sum("n_rated"), F.lit(0)).alias("rating_count"),
        F.sum("rating_sum").alias("_sum"),
    )
    return films.join(combined, "film_id").select(
        "movieId", "film_id", "members", "rating_count", mean(F.col("_sum"), F.col("rating_count")).alias("average_rating")
    )
