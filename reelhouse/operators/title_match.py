"""Find titles that differ by a few characters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = ["year", "length", "part", "text"]  # what two titles must have in common to be compared


def _part_start(length: Column, part: Column, parts: int) -> Column:
    return F.floor(length * part / parts).cast("int")


def _parts_of(titles: DataFrame, parts: int) -> DataFrame:
    """Each title (title, year) cut into ``parts`` parts, without the one that most titles have."""
    cut = titles.distinct().withColumn("length", F.length("title")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    )
    begin, end = (_part_start(F.col("length"), F.col("part") + i, parts) for i in (0, 1))
    cut = cut.select(F.col("title").alias("provider_title"), "year", "length", "part", F.col("title").substr(begin + 1, end - begin).alias("text"))
    rarest_first = Window.partitionBy("provider_title", "year").orderBy("_titles", "part")
    counted = cut.withColumn("_titles", F.count(F.lit(1)).over(Window.partitionBy(*PART)))
    return counted.withColumn("_rank", F.row_number().over(rarest_first)).where(F.col("_rank") < parts).drop("_titles", "_rank")


def pairs_to_compare(asked: DataFrame, titles: DataFrame, max_distance: int) -> DataFrame:
    """Pairs of titles (title, year, provider_title) that share a part, some of them repeatedly; all that are near are among them.

    If at most d characters differ and one title is cut into d + 2 parts, two
    parts are untouched and stand in the other title.  So one may be left out:
    the most common one, such as an article that very many titles begin with.

    Characters that are put in or left out before a part move it.  Two of the
    untouched parts have no more changes on either side than parts stand
    there, so a part is looked for in few places only.
    """
    parts, d = max_distance + 2, max_distance
    begin, end = (_part_start(F.col("length"), F.col("part") + i, parts) for i in (0, 1))
    wanted = asked.distinct().withColumn("own", F.length("title")).withColumn(
        "length", F.explode(F.sequence(F.greatest(F.col("own") - d, F.lit(0)), F.col("own") + d))
    ).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).withColumns({"begin": begin, "size": end - begin})
    wanted = wanted.withColumn("moved", F.explode(F.sequence(F.lit(-d), F.lit(d)))).withColumn("place", F.col("begin") + F.col("moved"))
    before, after = F.abs("moved"), F.abs(F.col("own") - F.col("length") - F.col("moved"))
    wanted = wanted.where(
        (before <= F.col("part")) & (after <= parts - 1 - F.col("part")) & (before + after <= d)
        & (F.col("place") >= 0) & (F.col("place") + F.col("size") <= F.col("own"))
    )
    wanted = wanted.select("title", "year", "length", "part", F.col("title").substr(F.col("place") + 1, F.col("size")).alias("text"))
    return wanted.join(_parts_of(titles, parts), PART).select("title", "year", "provider_title")


def similar_titles(asked: DataFrame, titles: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs of ``asked`` (title, year) and ``titles`` (title, year) of one year within an edit distance.

    Pairs are compared where they meet, so only near ones are shuffled to drop repeats.
    """
    met = pairs_to_compare(asked, titles, max_distance)
    return met.withColumn("distance", F.levenshtein("title", "provider_title", max_distance)).where("distance >= 0").distinct()


def match_failed_lookups(requests: DataFrame, provider_titles: DataFrame, max_distance: int = 2) -> DataFrame:
    """Lookups that no provider title answers, with the titles of the same year that nearly do.

    ``requests`` has src_order, movieId, lookup_title and lookup_year;
    ``provider_titles`` has lookup_title and lookup_year.
    """
    key = ["lookup_title", "lookup_year"]
    failed = requests.join(provider_titles, key, "left_anti")
    plain = lambda rows: rows.select(F.col("lookup_title").alias("title"), F.col("lookup_year").alias("year"))
    near = similar_titles(plain(failed), plain(provider_titles), max_distance).withColumnsRenamed(
        {"title": "lookup_title", "year": "lookup_year"}
    )
    return failed.join(near, key).select("src_order", "movieId", *key, "provider_title", "distance")
