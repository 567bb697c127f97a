"""Group ids that are joined by chains of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import ensure_checkpoint_dir


def links_through_keys(members: DataFrame, id_col: str, key_cols: list[str]) -> DataFrame:
    """Links (a, b) that join all ids with equal keys: each id is linked to the least id of its key.

    A key that very many ids share so costs one link for each of them, not one
    for each pair.  A key with a null part joins nothing.
    """
    held = members.dropna(subset=key_cols).select(id_col, *key_cols).distinct()
    least = held.groupBy(*key_cols).agg(F.min(id_col).alias("_least"))
    return held.join(least, key_cols).where(F.col(id_col) != F.col("_least")).select(
        F.col(id_col).alias("a"), F.col("_least").alias("b")
    )


def _least_neighbour(links: DataFrame) -> DataFrame:
    """For every node ``a`` of the links (a, b), the least of itself and its neighbours."""
    return links.groupBy("a").agg(F.min("b").alias("_b")).select("a", F.least("a", "_b").alias("least"))


def connected_groups(links: DataFrame) -> DataFrame:
    """(id, group_id) for every id of the links (a, b); a group is named by its least id.

    Two steps alternate.  First every id hands its least neighbour to all of
    its neighbours with larger ids, then to those with smaller ones.  Links so
    turn into stars around the least ids, and chains shorten by half or more
    each time.  It ends when a turn changes no link.
    """
    ensure_checkpoint_dir(links.sparkSession)
    # Every link points from its larger to its smaller end.
    down = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        both = down.union(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_least_neighbour(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.distinct().checkpoint()
        smaller = larger.join(_least_neighbour(larger), "a")
        turned = (
            smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(smaller.select("a", F.col("least").alias("b")))
            .where("a <> b").distinct().checkpoint()
        )
        same = turned.join(down, ["a", "b"], "left_anti").isEmpty() and turned.count() == down.count()
        down = turned
        if same:
            break
    stars = down.groupBy("a").agg(F.min("b").alias("group_id"))
    return stars.select(F.col("a").alias("id"), "group_id").union(
        stars.select(F.col("group_id").alias("id"), "group_id").distinct()
    )
