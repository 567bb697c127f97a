"""Erasing raters from a warehouse for good, as people may ask for.

The ids of erased raters are kept beside the tables, because the delivered
files still hold their ratings: every later load leaves those out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.sources.commit_log import read_if_stored
from reelhouse.sources.warehouse import Warehouse

ERASED = T.StructType([T.StructField("userId", T.LongType())])


def erased_raters(warehouse: Warehouse) -> DataFrame | None:
    """The ids (userId) of all erased raters, or None if nobody has ever asked."""
    if not any(r["event"] == "erasure" for r in warehouse.journal):
        return None
    return read_if_stored(warehouse.spark, f"{warehouse.root}/_erased", ERASED)


def without_erased(warehouse: Warehouse, rows: DataFrame, rater: str = "userId") -> DataFrame:
    """``rows`` without those of erased raters; rows that name no rater stay."""
    erased = erased_raters(warehouse)
    return rows if erased is None else rows.join(erased.withColumnRenamed("userId", rater), rater, "left_anti").select(rows.columns)


def erase_raters(warehouse: Warehouse, raters: DataFrame) -> list[str]:
    """Remove every stored row of the users in ``raters`` (userId), and keep them out of later loads.

    Ratings go from the current tables and from all earlier loads that are
    still kept, and refused input lines that name such a rater go too.  What
    holds none of them is not written again, so a repeated request changes
    nothing, and one that was stopped is finished by repeating it.

    Old copies are removed if this process has written them.  Those of
    earlier processes still hold the rows; their folders are returned, for
    their owner to remove.
    """
    asked = raters.select(F.col("userId").cast("long").alias("userId")).where("userId IS NOT NULL").distinct()
    known = erased_raters(warehouse)
    if known is None:
        warehouse.record(0, "erasure")
    else:
        asked = asked.join(known, "userId", "left_anti")
    asked.write.mode("append").parquet(f"{warehouse.root}/_erased")

    erased = erased_raters(warehouse)
    holds = lambda rows, rater: not rows.join(erased.withColumnRenamed("userId", rater), rater, "left_semi").isEmpty()
    warehouse.ensure_tables()
    for load_no, load in warehouse.kept_loads().items():
        if "ratings" in load["tables"] and holds(warehouse.table("ratings", load_no), "user_id"):
            warehouse.rewrite(load_no, "ratings", lambda rows: without_erased(warehouse, rows, "user_id"))
    if holds(warehouse.refused(), "userId"):
        warehouse.keep_refused(without_erased(warehouse, warehouse.refused()), instead=True)
    return warehouse.clear_unread()
