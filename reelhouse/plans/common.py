"""Shared derivations of the jobs: the films table, genre tokens and the ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.functions import titles as t
from reelhouse.operators import films, genres, ratings
from reelhouse.sources.tables import Inputs


def inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(spark, data_dir)


def films_table(src: Inputs, payload: list[str] | None = None) -> DataFrame:
    """The films table as a load without new lookups builds it, with all or some of the looked-up columns."""
    return films.enriched_movies(src.catalogue(), films.first_success_per_film(src.cache(), payload))


def tokens(src: Inputs, carry_year: bool = False) -> DataFrame:
    catalogue = src.catalogue()
    if carry_year:
        catalogue = catalogue.withColumn("release_year", t.release_year("title"))
        return genres.explode_genres(catalogue, carry=("release_year",))
    return genres.explode_genres(catalogue)


def links(src: Inputs) -> DataFrame:
    return genres.genre_links(tokens(src))


def ratings_table(src: Inputs) -> DataFrame:
    return ratings.conform_ratings(src.ratings())


def catalogue_years(src: Inputs) -> DataFrame:
    return src.catalogue().select("movieId", t.release_year("title").alias("release_year"))


def built_tables(src: Inputs) -> dict[str, DataFrame]:
    """The four warehouse tables as a load without new lookups builds them."""
    toks = tokens(src)
    dim = genres.genre_dimension(toks)
    return {
        "movies": films_table(src),
        "genres": dim,
        "movie_genres": genres.movie_genres_bridge(toks, dim),
        "ratings": ratings_table(src),
    }


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
