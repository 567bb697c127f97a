"""The append-only lookup log (the enrichment cache).

Every lookup attempt, success or failure, is one row.  A run appends its rows
as one committed batch under its run id, so a run is either fully visible or
not at all, earlier rows are never rewritten, and reading one run back is a
partition-pruned scan.  An optional seed is an
earlier, read-only log (for example one imported from CSV) whose rows count as
part of this log.

Compaction writes the compacted log into a new folder under ``compacted``
and only then appends a version marker naming it; from that marker on, the
log reads as the compacted rows plus the runs appended after it.  A
compaction stopped before its marker leaves the log as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import schemas
from reelhouse.sources.commit_log import CommitLog, read_if_stored
from reelhouse.sources.tables import conform

RUN_ROW = T.StructType([f for f in schemas.CACHE.fields if f.name != "run_id"])
VERSION = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("folder", T.StringType()),
    T.StructField("last_run", T.LongType()),
])


class LookupLog:
    def __init__(self, spark: SparkSession, path: str, seed: str | DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.seed = seed
        self.runs = CommitLog(spark, f"{self.path}/runs")

    def _seed(self) -> DataFrame | None:
        if self.seed is None:
            return None
        if isinstance(self.seed, DataFrame):
            return conform(self.seed, schemas.CACHE)
        return conform(self.spark.read.parquet(self.seed), schemas.CACHE)

    def _appended(self) -> DataFrame:
        return conform(self.runs.read(RUN_ROW).withColumnRenamed("batch_id", "run_id"), schemas.CACHE)

    def _version(self):
        """The newest compaction marker, if any."""
        versions = read_if_stored(self.spark, f"{self.path}/versions", VERSION)
        return versions.orderBy(F.desc("version")).first()

    def read(self) -> DataFrame:
        """All rows of the log: the seed (or the newest compaction), then every appended run."""
        version = self._version()
        if version is None:
            base, later = self._seed(), self._appended()
        else:
            base = conform(self.spark.read.schema(schemas.CACHE).parquet(version["folder"]), schemas.CACHE)
            later = self._appended().filter(F.col("run_id") > F.lit(version["last_run"]))
        return later if base is None else base.unionByName(later)

    def compact(self, compactor) -> None:
        """Replace the log's contents by ``compactor(rows)`` once that is completely written."""
        current = self.read()
        last_run = current.agg(F.max("run_id")).first()[0]
        folder = f"{self.path}/compacted/{uuid.uuid4().hex}"
        conform(compactor(current), schemas.CACHE).write.mode("errorifexists").parquet(folder)
        version = self._version()
        seq = 1 if version is None else version["version"] + 1
        marker = self.spark.createDataFrame([(seq, folder, int(last_run or 0))], VERSION)
        marker.coalesce(1).write.mode("append").parquet(f"{self.path}/versions")

    def run(self, run_id: int) -> DataFrame:
        """Rows appended by one run."""
        return self._appended().filter(F.col("run_id") == F.lit(run_id))

    def runs_since(self, run_id: int) -> DataFrame:
        """Rows appended by a run and those after it."""
        return self._appended().filter(F.col("run_id") >= F.lit(run_id))

    def append(self, rows: DataFrame, run_id: int) -> None:
        """Append one run's rows; a run that is in the log already, or has no rows, changes nothing."""
        self.runs.write(conform(rows, RUN_ROW), run_id, keep_empty=False)

    def append_new(self, rows: DataFrame, run_id: int) -> None:
        """Append the rows of a run that is known to be new and to have rows; the log is not read for it."""
        self.runs.add(conform(rows, RUN_ROW), run_id)

    def append_new_runs(self, rows: DataFrame) -> None:
        """Append the rows of new runs whose ``run_id`` follow one another; they all enter the log together."""
        self.runs.add_several(conform(rows, schemas.CACHE).withColumnRenamed("run_id", "batch_id"))

    def has_run(self, run_id: int) -> bool:
        """Whether the run's append has finished."""
        return self.runs.committed(run_id)
