"""Rating reports over the films table, the genre links and the ratings table.

Every report pre-aggregates ratings per film first (``film_rating_totals``)
and joins that per-film row to films or genre links, instead of fanning each
rating out over a join.  Sums and counts are added up after the join and the
mean is taken once, so the result equals aggregating the full pairing while
the shuffle carries one row per film and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions.columns import mean, rounded_mean
from reelhouse.functions.responses import box_office_usd, runtime_min
from reelhouse.operators.ratings import film_rating_totals
from reelhouse.operators.skew import join_hot


def join_movie_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every pair of a films row and a rating of the same film id."""
    films = movies.select("movie_id", "title", "release_year", "director")
    events = ratings.select("movie_id", "user_id", "rating", "timestamp")
    return join_hot(events, films, "movie_id", ["user_id", "timestamp"]).select(
        *films.columns, "user_id", "rating", "timestamp"
    )


def join_genre_ratings(bridge: DataFrame, genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every rating fanned out to the genres of its film, over the whole catalogue.

    Tasks hold their films' genres in a hash table and ratings pass by it, so
    that a film with very many ratings takes no more memory than others.
    """
    named = bridge.join(genres, "genre_id").hint("shuffle_hash")
    return ratings.select("movie_id", "user_id", "rating", "timestamp").join(named, "movie_id").select(
        "genre_id", "genre_name", "movie_id", "user_id", "rating", "timestamp"
    )


def movie_rating_stats(movies: DataFrame, ratings: DataFrame, min_ratings: int = 5) -> DataFrame:
    """Mean and count of ratings per (movie_id, title), for films with enough ratings."""
    totals = film_rating_totals(ratings)
    grouped = (
        movies.select("movie_id", "title")
        .join(totals, "movie_id")
        .groupBy("movie_id", "title")
        .agg(F.sum("n_rated").alias("rating_count"), F.sum("rating_sum").alias("_sum"))
    )
    return grouped.filter(F.col("rating_count") >= min_ratings).select(
        "movie_id", "title", rounded_mean(F.col("_sum"), F.col("rating_count")).alias("average_rating"),
        "rating_count",
    )


def genre_rating_stats(links: DataFrame, ratings: DataFrame, min_ratings: int = 50) -> DataFrame:
    """Mean and count of ratings per genre name, for genres with enough ratings.

    ``links`` holds (movie_id, genre_name) per kept token; repeated tokens and
    lines repeat the pairing and so count again.
    """
    totals = film_rating_totals(ratings)
    grouped = links.join(totals, "movie_id").groupBy("genre_name").agg(
        F.sum("n_rated").alias("total_ratings"), F.sum("rating_sum").alias("_sum")
    )
    return grouped.filter(F.col("total_ratings") >= min_ratings).select(
        "genre_name", rounded_mean(F.col("_sum"), F.col("total_ratings")).alias("average_rating"),
        "total_ratings",
    )


def known_directors(movies: DataFrame) -> DataFrame:
    return movies.filter(F.col("director").isNotNull() & (F.col("director") != schemas.PROVIDER_MISSING))


def director_movie_counts(movies: DataFrame) -> DataFrame:
    """Films rows per director text, rated or not; co-director lists are their own group."""
    return known_directors(movies).groupBy("director").agg(F.count("movie_id").alias("movie_count"))


def ratings_by_year(movies: DataFrame, ratings: DataFrame, min_movies: int = 10) -> DataFrame:
    """Per release year: rounded mean rating, rated films and ratings, for busy years."""
    totals = film_rating_totals(ratings)
    grouped = (
        movies.filter(F.col("release_year").isNotNull())
        .select("movie_id", "release_year")
        .join(totals, "movie_id")
        .groupBy("release_year")
        .agg(
            F.count_distinct("movie_id").alias("movie_count"),
            F.sum("n_rated").alias("total_ratings"),
            F.sum("rating_sum").alias("_sum"),
        )
    )
    return (
        grouped.filter(F.col("movie_count") >= min_movies)
        .select(
            "release_year",
            rounded_mean(F.col("_sum"), F.col("total_ratings")).alias("average_rating"),
            "movie_count",
            "total_ratings",
        )
        .orderBy("release_year")
    )


def top_movie(stats: DataFrame) -> DataFrame:
    """The film with the highest rounded mean; ties to the smallest movie_id, then title."""
    return (
        stats.orderBy(F.desc("average_rating"), "movie_id", "title")
        .limit(1)
        .select("title", "average_rating", "rating_count")
    )


def top_genres(stats: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` genres with the highest rounded mean; ties by genre name."""
    return stats.orderBy(F.desc("average_rating"), "genre_name").limit(k)


def top_director(counts: DataFrame) -> DataFrame:
    """The director text with the most films rows; ties to the smallest text."""
    return counts.orderBy(F.desc("movie_count"), "director").limit(1)


def director_rating_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per known director: rated films, non-null ratings and rounded mean rating."""
    totals = film_rating_totals(ratings)
    grouped = (
        known_directors(movies)
        .select("movie_id", "director")
        .join(totals, "movie_id")
        .groupBy("director")
        .agg(
            F.count_distinct("movie_id").alias("movie_count"),
            F.sum("n_rated").alias("rating_count"),
            F.sum("rating_sum").alias("_sum"),
        )
    )
    return grouped.filter(F.col("rating_count") >= 1).select(
        "director", "movie_count", "rating_count",
        rounded_mean(F.col("_sum"), F.col("rating_count")).alias("average_rating"),
    )


def genre_year_stats(tokens_with_year: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rounded mean and count of ratings per (genre name, release year of the line)."""
    totals = film_rating_totals(ratings)
    grouped = tokens_with_year.join(totals, "movie_id").groupBy("genre_name", "release_year").agg(
        F.sum("n_rated").alias("total_ratings"), F.sum("rating_sum").alias("_sum")
    )
    return grouped.select(
        "genre_name", "release_year",
        rounded_mean(F.col("_sum"), F.col("total_ratings")).alias("average_rating"), "total_ratings",
    )


def top_movies_per_genre(links: DataFrame, ratings: DataFrame, k: int = 10, min_ratings: int = 5) -> DataFrame:
    """The ``k`` best-rated films of every genre by rounded mean, ties by movie_id.

    The rank filter lets Spark keep only each genre's best ``k`` rows per task
    before the final window, so a genre holding many films is never sorted
    in one task.
    """
    totals = film_rating_totals(ratings)
    grouped = links.join(totals, "movie_id").groupBy("genre_name", "movie_id").agg(
        F.sum("n_rated").alias("rating_count"), F.sum("rating_sum").alias("_sum")
    )
    kept = grouped.filter(F.col("rating_count") >= min_ratings).select(
        "genre_name", "movie_id",
        rounded_mean(F.col("_sum"), F.col("rating_count")).alias("average_rating"), "rating_count",
    )
    rank = F.row_number().over(Window.partitionBy("genre_name").orderBy(F.desc("average_rating"), "movie_id"))
    return kept.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k).select(
        "genre_name", "rank", "movie_id", "average_rating", "rating_count"
    )


def unenriched_rated_films(
    ratings: DataFrame, catalogue_years: DataFrame, movies: DataFrame, lookup_state: DataFrame
) -> DataFrame:
    """Rated film ids missing from the films table, with their rating rows and why.

    ``catalogue_years`` holds (movieId, release_year) per catalogue line and
    ``lookup_state`` (movieId, has_success) per film in the lookup log.

    Stored films are marked and left out afterwards.  Spark would move an anti
    join ahead of the count and so shuffle every rating.
    """
    rated = ratings.groupBy("movieId").agg(F.count(F.lit(1)).alias("rating_rows"))
    stored = movies.select(F.col("movie_id").alias("movieId")).distinct().withColumn("_stored", F.lit(True))
    missing = rated.join(stored, "movieId", "left").where("_stored IS NULL").drop("_stored")
    lines = catalogue_years.groupBy("movieId").agg(
        F.lit(True).alias("_listed"), F.max(F.col("release_year").isNotNull().cast("int")).alias("_dated")
    )
    joined = missing.join(lines, "movieId", "left").join(lookup_state, "movieId", "left")
    state = (
        F.when(F.col("_listed").isNull(), "not_in_catalogue")
        .when(F.col("_dated") == 0, "no_year")
        .when(F.col("has_success").isNotNull() & ~F.col("has_success"), "failed")
        .otherwise("pending")
    )
    return joined.select("movieId", "rating_rows", state.alias("state"))


def box_office_by_year(movies: DataFrame) -> DataFrame:
    """Per release year of looked-up films: films, films reporting box office, total and mean."""
    films = movies.select("movie_id", "release_year", box_office_usd("box_office").alias("usd")).distinct()
    grouped = films.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("films"),
        F.count("usd").alias("with_box_office"),
        F.sum("usd").alias("total_box_office_usd"),
    )
    return grouped.select(
        "release_year", "films", "with_box_office", "total_box_office_usd",
        mean(F.col("total_box_office_usd").cast("double"), F.col("with_box_office")).alias("average_box_office_usd"),
    )


def runtime_by_genre(links: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre: looked-up films, those stating a runtime in minutes, and their mean runtime."""
    films = movies.select("movie_id", runtime_min("runtime_minutes").alias("runtime_min")).distinct()
    pairs = links.select("genre_name", "movie_id").distinct().join(films, "movie_id")
    return pairs.groupBy("genre_name").agg(
        F.count(F.lit(1)).alias("films"),
        F.count("runtime_min").alias("with_runtime"),
        F.avg("runtime_min").alias("average_runtime_min"),
    )


def external_score_agreement(films: DataFrame, links: DataFrame, ratings: DataFrame, min_ratings: int = 5) -> DataFrame:
    """Per external score and genre: films, mean own and external score (0 to 100), and their correlation.

    A film counts once per genre, however many catalogue lines it has, and
    needs ``min_ratings`` ratings.  The correlation is null where either
    score is the same for all films.
    """
    own = film_rating_totals(ratings).where(F.col("n_rated") >= min_ratings).select(
        "movie_id", (F.col("rating_sum") / F.col("n_rated") * 20).alias("own")
    )
    scores = (
        films.dropDuplicates(["movie_id"])
        .select("movie_id", (F.col("imdb_rating") * 10).alias("imdb_rating"), F.col("metascore").cast("double").alias("metascore"))
        .join(own, "movie_id")
        .unpivot(["movie_id", "own"], ["imdb_rating", "metascore"], "source", "external")
        .where(F.col("external").isNotNull())
    )
    differ = (F.min("own") < F.max("own")) & (F.min("external") < F.max("external"))
    together = F.try_divide(F.covar_pop("own", "external"), F.stddev_pop("own") * F.stddev_pop("external"))
    return scores.join(links.select("movie_id", "genre_name").distinct(), "movie_id").groupBy("source", "genre_name").agg(
        F.count(F.lit(1)).alias("films"), F.avg("own").alias("own_score"), F.avg("external").alias("external_score"),
        F.when(differ, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), together))).alias("correlation"),
    )


def genre_rating_trend(links: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre and UTC calendar year of the rating: non-null ratings and their rounded mean.

    Ratings are reduced per (film, year) first, then fanned out to the
    film's genre links; ratings without a timestamp fall in a null year.
    """
    per_film_year = ratings.groupBy("movie_id", F.year(F.date_from_unix_date(F.floor(F.col("timestamp") / 86_400).cast("int"))).alias("rating_year")).agg(
        F.count("rating").alias("n"), F.coalesce(F.sum("rating"), F.lit(0.0)).alias("s")
    )
    grouped = links.join(per_film_year, "movie_id").groupBy("genre_name", "rating_year").agg(
        F.sum("n").alias("total_ratings"), F.sum("s").alias("_sum")
    )
    return grouped.filter(F.col("total_ratings") > 0).select(
        "genre_name", "rating_year", rounded_mean(F.col("_sum"), F.col("total_ratings")).alias("average_rating"),
        "total_ratings",
    )


def rating_recency_by_film(ratings: DataFrame, newest: int, days: tuple[int, int] = (30, 365)) -> DataFrame:
    """Per rated film: all rows, and rows timestamped within the last ``days`` before ``newest``.

    ``newest`` is the epoch second the windows end at, normally the newest
    event of the table; rows without a timestamp count only in ``rows``.
    """
    ts = F.col("timestamp")
    short, long = days
    return ratings.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ts > F.lit(newest - short * 86400)).alias(f"last_{short}_days"),
        F.count_if(ts > F.lit(newest - long * 86400)).alias(f"last_{long}_days"),
    )


def director_name_stats(movies: DataFrame, ratings: DataFrame, separator: str = ", ") -> DataFrame:
    """Per single director name: films-table rows naming them, non-null ratings and rounded mean.

    Co-director lists are split on ``separator`` and names are trimmed; a
    film counts once for each name it lists.
    """
    totals = film_rating_totals(ratings)
    pattern = "".join(ch if ch.isalnum() else "\\" + ch for ch in separator)
    names = known_directors(movies).select(
        "movie_id", F.explode(F.split(F.col("director"), pattern, -1)).alias("name")
    ).select("movie_id", F.trim(F.col("name")).alias("director_name")).filter(F.col("director_name") != "")
    grouped = names.join(totals, "movie_id", "left").groupBy("director_name").agg(
        F.count(F.lit(1)).alias("movie_count"),
        F.coalesce(F.sum("n_rated"), F.lit(0)).alias("rating_count"),
        F.sum("rating_sum").alias("_sum"),
    )
    return grouped.select(
        "director_name", "movie_count", "rating_count",
        rounded_mean(F.col("_sum"), F.col("rating_count")).alias("average_rating"),
    )
