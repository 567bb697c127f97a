"""Numbered batches of rows under one folder, each stored exactly once.

Each batch is written as a new attempt folder, and only then is a commit
marker appended that names the attempt.  Readers see committed attempts only,
so a batch that is written again after a failure either finds its marker and
is skipped, or makes a fresh attempt.  Half-written attempts of a stopped run
stay unnamed and invisible.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())])


def read_if_stored(spark: SparkSession, path: str, schema: T.StructType, base_path: str | None = None) -> DataFrame:
    """The Parquet rows at ``path``, or none if nothing has been written there yet."""
    reader = spark.read.schema(schema)
    try:
        return (reader.option("basePath", base_path) if base_path else reader).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class CommitLog:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _markers(self) -> DataFrame:
        return read_if_stored(self.spark, f"{self.path}/commits", MARKER)

    def committed(self, batch_id: int) -> bool:
        return not self._markers().filter(F.col("batch_id") == batch_id).limit(1).isEmpty()

    def write(self, df: DataFrame, batch_id: int, keep_empty: bool = True) -> None:
        """Store ``df`` as batch ``batch_id`` unless that batch is already committed.

        Without ``keep_empty``, a batch that turns out to have no rows is not
        committed, and its number stays free.
        """
        if not self.committed(batch_id):
            self.add(df, batch_id, keep_empty)

    def add(self, df: DataFrame, batch_id: int, keep_empty: bool = True) -> None:
        """Store ``df`` as a batch that is known not to be committed, at a cost that earlier batches do not raise."""
        attempt = uuid.uuid4().hex
        folder = f"{self.path}/data/batch_id={batch_id}/attempt={attempt}"
        df.write.mode("errorifexists").parquet(folder)
        if not keep_empty and self.spark.read.schema(df.schema).parquet(folder).isEmpty():
            return
        self._commit(batch_id, batch_id, attempt)

    def add_several(self, df: DataFrame) -> None:
        """Store the rows of batches that are known not to be committed and whose ``batch_id`` follow one another, in one go.

        Tasks share out the batches, and each batch becomes one file.
        """
        attempt, seen = uuid.uuid4().hex, Observation()
        rows = df.observe(seen, F.min("batch_id").alias("first"), F.max("batch_id").alias("last")).withColumn("attempt", F.lit(attempt))
        rows.repartition("batch_id").write.mode("append").partitionBy("batch_id", "attempt").parquet(f"{self.path}/data")
        if seen.get["first"] is not None:
            self._commit(seen.get["first"], seen.get["last"], attempt)

    def _commit(self, first: int, last: int, attempt: str) -> None:
        """Append the markers of the batches ``first`` to ``last``, all at once."""
        markers = self.spark.range(first, last + 1).select(F.col("id").alias("batch_id"), F.lit(attempt).alias("attempt"))
        markers.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")

    def read(self, schema: T.StructType) -> DataFrame:
        """Every committed row with its ``batch_id``; one attempt per batch."""
        chosen = self._markers().groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
        data = read_if_stored(self.spark, f"{self.path}/data", T.StructType(schema.fields + MARKER.fields), f"{self.path}/data")
        return data.join(chosen, ["batch_id", "attempt"]).drop("attempt")

    def latest_before(self, batch_id: int) -> int | None:
        """The largest committed batch id below ``batch_id``, if any."""
        row = self._markers().filter(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()
        return None if row[0] is None else int(row[0])
