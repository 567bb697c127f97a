"""Catalogue title steps: release years, cleaned titles, lookup keys and title checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import titles as t


def with_release_year(catalogue: DataFrame, title_col: str = "title") -> DataFrame:
    """Add ``release_year`` derived from each line's raw title."""
    return catalogue.withColumn("release_year", t.release_year(title_col))


def extract_release_year(catalogue: DataFrame) -> DataFrame:
    """One row per catalogue line with its derived release year; the title is unchanged."""
    return catalogue.select("src_order", "movieId", "title", t.release_year("title").alias("release_year"))


def clean_titles(catalogue: DataFrame) -> DataFrame:
    """One row per catalogue line with the title stored with its lookup attempts."""
    return catalogue.select(
        "src_order",
        "movieId",
        t.release_year("title").alias("release_year"),
        t.title_cleaned("title").alias("title_cleaned"),
    )


def filter_has_year(df: DataFrame, year_col: str = "release_year") -> DataFrame:
    return df.filter(F.col(year_col).isNotNull())


def lookup_requests(catalogue: DataFrame) -> DataFrame:
    """The lookup key of every catalogue line that has a release year."""
    dated = filter_has_year(with_release_year(catalogue))
    return dated.select(
        "src_order",
        "movieId",
        t.lookup_title("title").alias("lookup_title"),
        F.col("release_year").alias("lookup_year"),
    )


def title_year_anomalies(catalogue: DataFrame) -> DataFrame:
    """Titles that look dated but give no release year, so they are never looked up."""
    candidates = catalogue.filter(
        F.col("title").isNotNull() & t.release_year("title").isNull() & F.col("title").rlike(t.DATED)
    )
    reason = (
        F.when(t.release_year(t.strip_trailing_space("title")).isNotNull(), "trailing_whitespace")
        .when(F.col("title").rlike(t.YEAR_RANGE), "year_range")
        .otherwise("other")
    )
    return candidates.select("src_order", "movieId", "title", reason.alias("reason"))


def catalogue_duplicate_ids(catalogue: DataFrame) -> DataFrame:
    """Film ids on two or more catalogue lines, and how many distinct versions they hold."""
    return (
        catalogue.groupBy("movieId")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct(F.struct("title", "genres")).alias("versions"),
            F.min("src_order").alias("first_src_order"),
            F.max("src_order").alias("last_src_order"),
        )
        .filter(F.col("lines") > 1)
    )
