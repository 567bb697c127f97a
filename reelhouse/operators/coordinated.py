"""Groups of raters who rate the same films at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.components import connected_groups
from reelhouse.session import ensure_checkpoint_dir

MUCH_RATED = 10_000  # films that are looked at last, the most rated ones at the very end
SPAN = 8  # windows in which events meet at a time


def _films_in_order(events: DataFrame) -> DataFrame:
    """The events with the number of the rater's ``films``, and the ``place`` of the film among them: much rated ones come last.

    Films are counted by their timestamps in the events as shuffled by rater: with all columns in use, both steps
    share one shuffle, and the events are read once.
    """
    by_rater = events.repartition("userId")
    rated = by_rater.groupBy("movieId").agg(F.count("timestamp").alias("_rated"))
    much = rated.orderBy(F.desc("_rated"), "movieId").limit(MUCH_RATED)
    in_order = Window.partitionBy("userId").orderBy(F.coalesce("_rated", F.lit(0)), "movieId")
    placed = by_rater.join(F.broadcast(much), "movieId", "left").withColumn("place", F.dense_rank().over(in_order))
    return placed.withColumn("films", F.max("place").over(Window.partitionBy("userId"))).drop("_rated")


def _shared_films(events: DataFrame, window: int) -> DataFrame:
    """For raters ``a`` < ``b`` the number ``shared`` of films that both rated within ``window`` seconds.

    Events meet within spans of time; those near the end of a span are also in the next one.
    """
    span = lambda time: F.floor(time / (SPAN * window))
    both = F.array_distinct(F.array(span(F.col("timestamp")), span(F.col("timestamp") + window)))
    spread = events.select("userId", "films", "movieId", "timestamp", F.explode(both).alias("span"))
    x, y = spread.alias("x"), spread.alias("y")
    near = x.join(y, (F.col("x.movieId") == F.col("y.movieId")) & (F.col("x.span") == F.col("y.span"))).where(
        (F.col("x.userId") < F.col("y.userId")) & (F.abs(F.col("x.timestamp") - F.col("y.timestamp")) <= window)
    )
    pair = [F.col("x.userId").alias("a"), F.col("y.userId").alias("b"), F.col("x.films").alias("films_a"), F.col("y.films").alias("films_b")]
    return near.select(*pair, "x.movieId").distinct().groupBy("a", "b", "films_a", "films_b").agg(F.count(F.lit(1)).alias("shared"))


def coordinated_rating_groups(
    ratings: DataFrame, window: int = 600, min_films: int = 3, min_share: float = 0.5
) -> DataFrame:
    """Raters linked by films that both rated within ``window`` seconds, with their group and its size.

    Two raters are linked if they share at least ``min_films`` films in this
    way, and these are at least ``min_share`` of the films of each.

    So if every rater leaves out some films at the end of one common order,
    linked raters still share ``min_films`` of the others.  Much rated films,
    which bring together very many raters by chance, are left out first.
    Only raters who share enough of the others are compared by all films.
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    # Unlike dropna(), this tells Spark that no later step has to look for nulls again, which would part shared shuffles.
    events = ratings.select("userId", "movieId", "timestamp").where(
        "userId IS NOT NULL AND movieId IS NOT NULL AND timestamp IS NOT NULL"
    )
    needed = lambda films: F.greatest(F.lit(min_films), F.ceil(films * min_share))
    first = F.col("films") - needed(F.col("films")) + max(min_films, 1)
    placed = _films_in_order(events).where(F.col("films") >= min_films)
    most = F.greatest("films_a", "films_b")
    likely = _shared_films(placed.where(F.col("place") <= first), window).where(
        (F.col("shared") >= min_films) & (F.least("films_a", "films_b") >= most * min_share)
    ).checkpoint()
    links, open_pairs = likely.where(F.col("shared") >= needed(most)), likely.where(F.col("shared") < needed(most)).drop("shared")
    if not open_pairs.isEmpty():
        raters = open_pairs.select(F.explode(F.array("a", "b")).alias("userId")).distinct()
        theirs = events.join(raters, "userId").distinct()
        of_a = theirs.select(F.col("userId").alias("a"), "movieId", F.col("timestamp").alias("_a"))
        of_b = theirs.select(F.col("userId").alias("b"), "movieId", F.col("timestamp").alias("_b"))
        near = open_pairs.join(of_a, "a").join(of_b, ["b", "movieId"]).where(F.abs(F.col("_a") - F.col("_b")) <= window)
        counted = near.groupBy("a", "b", "films_a", "films_b").agg(F.count_distinct("movieId").alias("shared"))
        links = links.unionByName(counted.where(F.col("shared") >= needed(most)))
    groups = connected_groups(links.select("a", "b"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("raters"))
    return groups.join(sizes, "group_id").select(F.col("id").alias("userId"), "group_id", "raters")
