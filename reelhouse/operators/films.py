"""The films table and its lookup-log inputs: first successes, compaction, normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions import responses as r
from reelhouse.functions import titles as t
from reelhouse.functions.columns import missing_to_null

ORDER = ["run_id", "src_order"]


def _earliest(df: DataFrame, rank_first: list, columns: list[str]) -> DataFrame:
    """One row per movieId: the row with the smallest key, where the key starts with ``rank_first``.

    ``min`` over a struct is an ordinary combinable aggregate, so every task
    reduces its rows per film before the shuffle; a film with a huge number of
    log rows never gathers in one place.  Remaining struct fields only break
    ties between exact copies.
    """
    key = F.struct(*rank_first, *ORDER, *[c for c in columns if c not in ("movieId", *ORDER)])
    picked = df.groupBy("movieId").agg(F.min(key).alias("_row"))
    return picked.select(*[F.col("movieId" if c == "movieId" else f"_row.{c}").alias(c) for c in columns])


def first_success_per_film(cache: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """For each film, its success row with the smallest (run_id, src_order).

    With ``columns``, only those are read and shuffled, besides the key.
    """
    successes = cache.filter(F.col("status") == schemas.STATUS_SUCCESS)
    return _earliest(successes, [], schemas.CACHE_COLUMNS if columns is None else ["movieId", *columns])


def compact_cache(cache: DataFrame) -> DataFrame:
    """One row per film: its first success, or else its earliest failed row."""
    not_success = F.coalesce(F.col("status") != schemas.STATUS_SUCCESS, F.lit(True))
    return _earliest(cache, [not_success.alias("_not_success")], schemas.CACHE_COLUMNS)


def enriched_movies(catalogue: DataFrame, first_success: DataFrame) -> DataFrame:
    """The films table: one row per catalogue line whose film has a first success.

    Title and year come from the raw catalogue line (the title keeps its year
    text); the payload comes from the first success, with ``N/A`` text as null.
    Payload columns that ``first_success`` lacks are left out.
    """
    held = [c for c in schemas.PAYLOAD_COLUMNS if c in first_success.columns]
    payload = [(missing_to_null(c) if c in schemas.PAYLOAD_TEXT_COLUMNS else F.col(c)).alias(c) for c in held]
    looked_up = first_success.select("movieId", *payload)
    lines = catalogue.select("movieId", "title")
    return lines.join(looked_up, "movieId").select(
        F.col("movieId").alias("movie_id"),
        "title",
        t.release_year("title").alias("release_year"),
        *held,
    )


def normalize_box_office(first_success: DataFrame) -> DataFrame:
    return first_success.select("movieId", "box_office", r.box_office_usd("box_office").alias("box_office_usd"))


def normalize_runtime(first_success: DataFrame) -> DataFrame:
    return first_success.select(
        "movieId", "runtime_minutes", r.runtime_min("runtime_minutes").alias("runtime_min")
    )


def normalized_movies(movies: DataFrame) -> DataFrame:
    """The films table with whole-dollar box office and runtime minutes beside the raw text.

    The films table already holds one film's payload on each of its lines, so
    the numbers are computed per row without another join.
    """
    return movies.select(
        *[F.col(f.name) for f in schemas.MOVIES.fields],
        r.box_office_usd("box_office").alias("box_office_usd"),
        r.runtime_min("runtime_minutes").alias("runtime_min"),
    )


def cache_conflicts(cache: DataFrame) -> DataFrame:
    """Films with more than one log row: attempts, outcome mix and distinct success payloads."""
    success = F.col("status") == schemas.STATUS_SUCCESS
    payload = F.struct(
        *[
            (missing_to_null(c) if c in schemas.PAYLOAD_TEXT_COLUMNS else F.col(c)).alias(c)
            for c in schemas.PAYLOAD_COLUMNS
        ]
    )
    return (
        cache.groupBy("movieId")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(success).alias("successes"),
            F.count_if(F.col("status") == schemas.STATUS_FAILED).alias("failures"),
            F.count_distinct(F.when(success, payload)).alias("payloads"),
            F.count_distinct("run_id").alias("runs"),
        )
        .filter(F.col("rows") > 1)
    )


def film_lookup_state(cache: DataFrame) -> DataFrame:
    """Per film in the log: whether it has any success (``has_success``)."""
    return cache.groupBy("movieId").agg(
        F.max((F.col("status") == schemas.STATUS_SUCCESS).cast("int")).alias("_s")
    ).select("movieId", (F.col("_s") == 1).alias("has_success"))


def enrichment_coverage_by_year(catalogue: DataFrame, cache: DataFrame) -> DataFrame:
    """Per release year: catalogue lines enriched, failed only, or never attempted."""
    lines = catalogue.select("movieId", t.release_year("title").alias("release_year"))
    state = film_lookup_state(cache)
    joined = lines.join(state, "movieId", "left")
    return joined.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("has_success")).alias("enriched"),
        F.count_if(~F.col("has_success")).alias("failed_only"),
        F.count_if(F.col("has_success").isNull()).alias("never_attempted"),
    )
