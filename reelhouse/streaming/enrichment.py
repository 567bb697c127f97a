"""Streaming enrichment: look up catalogue lines as they arrive, within a budget per micro-batch.

Arriving lines are first added to a staged catalogue (the lines seen so
far), so a line that did not fit into one batch's budget is asked in a later
batch.  Each micro-batch then makes one ordinary enrichment run over the
staged catalogue and the lookup log.  The run's id is noted under the batch
id before anything is asked, so a batch replayed after a failure finishes the
same run, or asks nothing if that run is in the log.  ``finish_backlog`` looks
up what is left once no more lines are expected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelhouse import schemas
from reelhouse.plans.enrichment import drain_backlog, next_run, run_enrichment
from reelhouse.sources.commit_log import CommitLog
from reelhouse.sources.lookup_log import LookupLog
from reelhouse.streaming.ratings import AVAILABLE_NOW

RUN = T.StructType([T.StructField("run_id", T.LongType())])


def catalogue_lines(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Catalogue line files in ``folder`` as an unbounded stream."""
    reader = spark.readStream.schema(schemas.CATALOGUE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def staged_lines(spark: SparkSession, staged_path: str) -> DataFrame:
    """All catalogue lines that have arrived."""
    return CommitLog(spark, f"{staged_path}/lines").read(schemas.CATALOGUE).drop("batch_id")


def start_catalogue_enrichment(
    lines: DataFrame, log: LookupLog, provider, staged_path: str, checkpoint: str,
    budget_per_batch: int = schemas.DEFAULT_BUDGET, trigger: dict | None = None,
) -> StreamingQuery:
    spark = lines.sparkSession
    staged, runs = CommitLog(spark, f"{staged_path}/lines"), CommitLog(spark, f"{staged_path}/runs")

    def enrich(batch: DataFrame, batch_id: int) -> None:
        staged.write(batch, batch_id)
        if not runs.committed(batch_id):
            runs.write(spark.createDataFrame([(next_run(log.read())[0],)], RUN), batch_id)
        run_id = runs.read(RUN).where(f"batch_id = {batch_id}").first()["run_id"]
        if not log.has_run(run_id):
            run_enrichment(staged_lines(spark, staged_path), log, provider, budget_per_batch, run_id=run_id)

    return (
        lines.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(enrich)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def finish_backlog(
    spark: SparkSession, log: LookupLog, provider, staged_path: str, budget_per_run: int = schemas.DEFAULT_BUDGET
) -> list[int]:
    """Look up every arrived line that the stream's budget left pending; the ids of the runs made."""
    return drain_backlog(staged_lines(spark, staged_path), log, provider, budget_per_run)
