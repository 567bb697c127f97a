"""The catalogue as it was at every delivery, stored as a log of changes.

Each delivery appends only the lines that came or went with it, so storage
grows with the changes and earlier deliveries are not needed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.sources.commit_log import read_if_stored

LINE = ["movieId", "title", "genres"]
CHANGES = T.StructType([
    T.StructField("movieId", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("held", T.BooleanType()),
    T.StructField("delivery", T.IntegerType()),
])


class CatalogueHistory:
    """History of catalogue lines under ``path``; deliveries are numbered upward."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def changes(self) -> DataFrame:
        return read_if_stored(self.spark, self.path, CHANGES)

    def take_in(self, lines: DataFrame, delivery: int) -> None:
        """Store how ``lines`` differ from the delivery before.

        Repeated lines count once.  Taking in the newest delivery again
        changes nothing, so a stopped call can simply be repeated.
        """
        known = self.changes().groupBy(*LINE).agg(F.max_by("held", "delivery").alias("was"))
        now = lines.select(*LINE).withColumns({"was": F.lit(None).cast("boolean"), "now": F.lit(True)})
        both = known.withColumn("now", F.lit(None).cast("boolean")).unionByName(now).groupBy(*LINE).agg(
            F.coalesce(F.max("was"), F.lit(False)).alias("was"), F.coalesce(F.max("now"), F.lit(False)).alias("held")
        )
        changed = both.where("was <> held").select(*LINE, "held")
        changed.write.mode("append").parquet(f"{self.path}/delivery={delivery}")

    def lines(self) -> DataFrame:
        """Each line with the delivery it came with (``valid_from``) and the one that lacked it (``valid_to``)."""
        in_order = Window.partitionBy(*LINE).orderBy("delivery")
        runs = self.changes().withColumn("valid_to", F.lead("delivery").over(in_order)).where("held")
        return runs.select(*LINE, F.col("delivery").alias("valid_from"), "valid_to")

    def at(self, delivery: int) -> DataFrame:
        """The distinct lines of the catalogue as of a delivery."""
        valid = (F.col("valid_from") <= delivery) & (F.col("valid_to").isNull() | (F.col("valid_to") > delivery))
        return self.lines().where(valid).select(*LINE)
