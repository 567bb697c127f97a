"""Budgeted, resumable enrichment runs against the append-only lookup log.

One run: read the log, find catalogue lines with a year whose film has no log
row, take the first ``budget`` of them in file order, ask the provider, and
append one outcome row per batch line under a new run id.  The batch depends
only on the catalogue and the log, so a run stopped before its append is
repeated exactly by the next call; once appended, its lines are no longer
pending and are never asked again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import schemas
from reelhouse.operators import enrichment as e
from reelhouse.operators.fetch import Fetcher, fetch_answers, http_fetcher
from reelhouse.operators.numbering import consecutive_ids
from reelhouse.plans import sql
from reelhouse.plans.common import inputs
from reelhouse.session import work_area
from reelhouse.sources.lookup_log import LookupLog
from reelhouse.sources.tables import CACHE_TABLE, Inputs

RUN_COLUMNS = [f.name for f in schemas.LOOKUP_ROW.fields] + ["run_id"]
LEAST_BLOCK = 1000  # lines that are stored together, if a run asks for fewer
RECORDED_TOGETHER = 100_000  # lines with recorded answers that enter the log together, in as many runs as they take


class ResponseTable:
    """A provider whose answers are recorded in a table keyed by (lookup_title, lookup_year)."""

    def __init__(self, responses: DataFrame):
        self.responses = responses

    def answer(self, requests: DataFrame, budget: int) -> DataFrame:
        return e.answer_lookups(requests, self.responses)


class LiveProvider:
    """A provider asked over HTTP from inside Spark tasks.

    The raw answers are written to a staging folder as soon as they arrive
    and parsed from there, so a failure while parsing or appending to the
    log repeats no request; only a task lost during the fetch itself asks
    its own lines again.
    """

    def __init__(self, fetcher: Fetcher, partitions: int = 8):
        self.fetcher = fetcher
        self.partitions = partitions

    def answer(self, requests: DataFrame, budget: int) -> DataFrame:
        spark = requests.sparkSession
        staged = work_area(spark, "fetched-answers")
        fetch_answers(requests, self.fetcher, self.partitions).write.mode("errorifexists").parquet(staged)
        return spark.read.parquet(staged)


@dataclass
class EnrichmentRun:
    """A run's id and the log rows it appended (``None`` when the budget allowed no lookups)."""

    run_id: int
    rows: DataFrame | None

    @property
    def attempted(self) -> int:
        """Lookups the run made: its rows in the log, counted on demand."""
        return 0 if self.rows is None else self.rows.count()


def next_run(cache: DataFrame) -> tuple[int, int]:
    """The next run id and the next log position after every existing row."""
    top = cache.agg(F.max("run_id").alias("r"), F.max("src_order").alias("s")).first()
    run_id = (top["r"] or 0) + 1
    first = (top["s"] + 1) if top["s"] is not None else 0
    return int(run_id), int(first)


def run_outcomes(catalogue: DataFrame, cache: DataFrame, provider, budget: int, run_id: int, first: int) -> DataFrame:
    """The log rows one run would append (lazy; asking the provider happens when it is evaluated)."""
    batch = e.budget_batch(e.pending_lookups(catalogue, cache), budget)
    answered = provider.answer(e.with_lookup_key(batch), budget)
    return e.lookup_outcomes(answered, run_id, first)


def run_enrichment(catalogue: DataFrame, log: LookupLog, provider, budget: int = schemas.DEFAULT_BUDGET,
                   run_id: int | None = None, position: tuple[int, int] | None = None) -> EnrichmentRun:
    """One budgeted run: append this run's outcomes to ``log`` and return them.

    ``position`` is the log's ``next_run`` when the caller already knows it.
    The backlog is evaluated once, inside the append job; an empty batch
    writes nothing.  Nothing is written when the budget is zero or less.
    """
    cache = log.read()
    next_id, first = position if position is not None else next_run(cache)
    run_id = next_id if run_id is None else run_id
    if budget <= 0:
        return EnrichmentRun(run_id, None)
    log.append(run_outcomes(catalogue, cache, provider, budget, run_id, first), run_id)
    return EnrichmentRun(run_id, log.run(run_id))


def _job_log(spark: SparkSession, src: Inputs) -> LookupLog:
    """A new log folder in the work area whose seed is the input lookup log."""
    return LookupLog(spark, work_area(spark, "lookup-log"), seed=src.path(CACHE_TABLE))


def _empty_run(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.CACHE).select(*RUN_COLUMNS)


def incremental_enrichment_run(spark: SparkSession, data_dir: str, budget: int = schemas.DEFAULT_BUDGET) -> DataFrame:
    """One budgeted run over the input log, answered from the recorded provider responses."""
    src = inputs(spark, data_dir)
    run = run_enrichment(src.catalogue(), _job_log(spark, src), ResponseTable(src.responses()), budget)
    return run.rows.select(*RUN_COLUMNS) if run.rows is not None else _empty_run(spark)


INCREMENTAL_ENRICHMENT_RUN_SQL = sql.with_ctes(*sql.run_ctes(1000)) + f"""
SELECT {", ".join(RUN_COLUMNS)} FROM new_rows
"""


def resumed_enrichment_runs(spark: SparkSession, data_dir: str, budget: int = schemas.DEFAULT_BUDGET) -> DataFrame:
    """Two consecutive budgeted runs, the second resuming from the log the first left."""
    src = inputs(spark, data_dir)
    log = _job_log(spark, src)
    provider = ResponseTable(src.responses())
    first = run_enrichment(src.catalogue(), log, provider, budget)
    second = run_enrichment(src.catalogue(), log, provider, budget)
    runs = [r.run_id for r in (first, second) if r.rows is not None]
    cols = [f.name for f in schemas.LOOKUP_ROW.fields]
    if not runs:
        return _empty_run(spark).select(*cols)
    return log.read().filter(F.col("run_id").isin(runs)).select(*cols)


def _dealt_to_runs(batches: Iterator[pa.RecordBatch], budget: int, runs: int, last: int) -> Iterator[pa.RecordBatch]:
    """The lines that the next ``runs`` runs ask for, with the ``run`` from 0 and their ``batch_position`` from 1 over all of them.

    Lines come in order of ``place``.  A run takes the next ``budget`` of
    those that no run before it has asked for; earlier runs ended at ``last``.
    """
    run = taken = position = 0
    end = last
    for batch in batches:
        dealt, positions = [], []
        for place, first in zip(batch["place"].to_pylist(), batch["first"].to_pylist(), strict=True):
            if taken == budget:
                run, taken, last = run + 1, 0, end
            asked = run < runs and first > last
            if asked:
                taken, position, end = taken + 1, position + 1, place
            dealt.append(run if asked else None)
            positions.append(position)
        of_run = pa.array(dealt, pa.int64())
        numbered = [*batch.columns, of_run, pa.array(positions, pa.int64())]
        yield pa.RecordBatch.from_arrays(numbered, [*batch.schema.names, "run", "batch_position"]).filter(of_run.is_valid())


def _ask_in_runs(lines: DataFrame, log: LookupLog, provider, budget: int, run_id: int, position: int) -> list[int]:
    """Ask for all ``lines`` in order, ``budget`` a run; the run ids made.

    ``place`` numbers the lines from 1, and ``first`` is a place: a line is
    left out if an earlier run has asked for the line there.  The lines are
    stored in blocks, so a run reads only the few blocks that it may need.
    Only the places of the lines pass through one task, which deals them to runs.
    Recorded answers are found and parsed for all lines in one go, and many
    runs take theirs and enter the log together.  A live provider is asked
    within the run, which is in the log before the next one starts.
    """
    spark, recorded = lines.sparkSession, isinstance(provider, ResponseTable)
    runs = max(1, RECORDED_TOGETHER // budget) if recorded else 1
    staged, width = work_area(spark, "backlog"), max(budget * runs, LEAST_BLOCK)
    requests = e.with_lookup_key(lines)
    if recorded:
        answered = provider.answer(requests, budget).withColumn("batch_position", F.col("place"))
        requests = e.lookup_outcomes(answered, run_id, position, "place", "first")
    blocks = requests.withColumn("block", F.floor((F.col("place") - 1) / width).cast("int")).repartition("block")
    blocks.write.mode("errorifexists").partitionBy("block").parquet(staged)
    stored = spark.read.schema(blocks.schema).parquet(staged)
    opens = F.count_if(F.col("place") == F.col("first"))
    ahead = dict(stored.groupBy("block").agg(opens).collect())  # by block, the lines that no earlier run can have asked for
    numbered = T.StructType([*stored.select("place", "first").schema.fields, T.StructField("run", T.LongType()), T.StructField("batch_position", T.LongType())])
    left, last, made = sum(ahead.values()), 0, []
    while left:
        block = end = last // width
        sure = 0
        while sure < budget * runs and end < max(ahead):
            end += 1
            sure += ahead.get(end, 0)
        batch = stored.where(F.col("block").between(block, end) & (F.col("first") > last))
        places = batch.select("place", "first").coalesce(1).orderBy("place")
        dealt = places.mapInArrow(lambda b, last=last: _dealt_to_runs(b, budget, runs, last), numbered).drop("first")
        batch = batch.join(F.broadcast(dealt), "place")
        seen = Observation()
        batch = batch.observe(
            seen, F.count(F.lit(1)).alias("lines"), F.max("place").alias("last"), F.max("run").alias("run"), opens.alias("opened")
        )
        if recorded:
            rows = batch.withColumns({"src_order": F.col("batch_position") + F.lit(position - 1), "run_id": F.col("run") + F.lit(run_id)})
            log.append_new_runs(rows)
        else:
            log.append_new(e.lookup_outcomes(provider.answer(batch, budget), run_id, position), run_id)
        done = seen.get
        made.extend(range(run_id, run_id + done["run"] + 1))
        run_id, position, last, left = made[-1] + 1, position + done["lines"], done["last"], left - done["opened"]
    return made


def drain_backlog(catalogue: DataFrame, log: LookupLog, provider, budget: int = schemas.DEFAULT_BUDGET) -> list[int]:
    """Repeat budgeted runs until nothing is pending; return the run ids made.

    The pending lines are found once.  A film on several lines is asked for
    with the first of them, and with the others of the same run.
    """
    if budget <= 0:
        raise ValueError("budget per run must be positive")
    cache = log.read()
    first_run, position = next_run(cache)
    lines = consecutive_ids(e.pending_lookups(catalogue, cache), [F.col("src_order").asc()], "place")
    firsts = lines.groupBy("movieId").agg(F.min("place").alias("first"))
    return _ask_in_runs(lines.join(firsts, "movieId"), log, provider, budget, first_run, position)


def enrichment_backlog_drain(spark: SparkSession, data_dir: str, budget: int = schemas.DEFAULT_BUDGET) -> DataFrame:
    """Every attempt of the runs that drain the lookup backlog."""
    src = inputs(spark, data_dir)
    log = _job_log(spark, src)
    made = drain_backlog(src.catalogue(), log, ResponseTable(src.responses()), budget)
    if not made:
        return _empty_run(spark)
    return log.runs_since(made[0]).select(*RUN_COLUMNS)


def retry_failed(catalogue: DataFrame, log: LookupLog, provider, budget: int = schemas.DEFAULT_BUDGET) -> list[int]:
    """Ask again for every line whose film has only failed so far, ``budget`` lines a run; the run ids made.

    What is to be asked is settled before the first run, so a line that fails
    again is not asked twice.
    """
    if budget <= 0:
        raise ValueError("budget per run must be positive")
    cache = log.read()
    first_run, position = next_run(cache)
    failed = e.retry_failed_lookups(catalogue, cache).where("had_failure").drop("had_failure")
    lines = consecutive_ids(failed, [F.col("src_order").asc()], "place").withColumn("first", F.col("place"))
    return _ask_in_runs(lines, log, provider, budget, first_run, position)


def failed_lookup_retry_run(spark: SparkSession, data_dir: str, budget: int = schemas.DEFAULT_BUDGET) -> DataFrame:
    """Every film whose lookups have all failed asked again, so that an outage does not shut it out for good."""
    src = inputs(spark, data_dir)
    log = _job_log(spark, src)
    made = retry_failed(src.catalogue(), log, ResponseTable(src.responses()), budget)
    return log.runs_since(made[0]).select(*RUN_COLUMNS) if made else _empty_run(spark)


RESUMED_ENRICHMENT_RUNS_SQL = sql.with_ctes(
    sql.run_ctes(1000)[0],
    """first_batch AS (
    SELECT * FROM pending ORDER BY src_order LIMIT 1000
)""",
    """second_batch AS (
    SELECT * FROM pending WHERE movieId NOT IN (SELECT movieId FROM first_batch) ORDER BY src_order LIMIT 1000
)""",
    f"""answered AS (
    SELECT b.*, r.http_status, r.body
    FROM (SELECT * FROM first_batch UNION ALL SELECT * FROM second_batch) b
    LEFT JOIN lookup_responses r ON r.lookup_title = {sql.lookup_title('b.title')} AND r.lookup_year = b.release_year
)""",
) + f"""
SELECT movieId, {sql.cleaned_title('title')} AS title, release_year,
       CASE WHEN {sql.accepted('http_status', 'body')} THEN 'success' ELSE 'failed' END AS status,
       {sql.payload('http_status', 'body')}
FROM answered
"""


def enrichment_run_counts(spark: SparkSession, data_dir: str, budget: int = schemas.DEFAULT_BUDGET) -> DataFrame:
    """What one budgeted run would do: log size before, backlog, attempts, successes, size after.

    Nothing is written.  The three inputs are tagged, stacked and counted in
    one aggregate.
    """
    src = inputs(spark, data_dir)
    catalogue, cache = src.catalogue(), src.cache()
    run_id, first = next_run(cache)
    pending = e.pending_lookups(catalogue, cache)
    parts = [
        cache.select(F.lit("cache").alias("k"), F.lit(False).alias("ok")),
        pending.select(F.lit("pending").alias("k"), F.lit(False).alias("ok")),
    ]
    if budget > 0:
        outcomes = run_outcomes(catalogue, cache, ResponseTable(src.responses()), budget, run_id, first)
        parts.append(outcomes.select(F.lit("attempt").alias("k"), (F.col("status") == schemas.STATUS_SUCCESS).alias("ok")))
    tagged = parts[0].unionByName(parts[1])
    for p in parts[2:]:
        tagged = tagged.unionByName(p)
    counts = tagged.agg(
        F.count_if(F.col("k") == "cache").alias("cached_before"),
        F.count_if(F.col("k") == "pending").alias("pending"),
        F.count_if(F.col("k") == "attempt").alias("attempted"),
        F.count_if((F.col("k") == "attempt") & F.col("ok")).alias("succeeded"),
    )
    return counts.select(
        "cached_before", "pending", "attempted", "succeeded",
        (F.col("cached_before") + F.col("attempted")).alias("cached_after"),
    )


# Session settings naming the live metadata service; the key is read from the
# session so that it never appears in code or in a column.
ENDPOINT_CONF = "spark.reelhouse.metadata.endpoint"
API_KEY_CONF = "spark.reelhouse.metadata.secretKey"
TIMEOUT_CONF = "spark.reelhouse.metadata.timeoutSeconds"
# The provider's public JSON endpoint, used when the session names none.
DEFAULT_ENDPOINT = "https://www.omdbapi.com/"


def live_provider(spark: SparkSession, partitions: int = 8) -> LiveProvider:
    """The live provider the session's settings describe (5 s timeout by default)."""
    endpoint = spark.conf.get(ENDPOINT_CONF, DEFAULT_ENDPOINT)
    key = spark.conf.get(API_KEY_CONF, "")
    timeout = float(spark.conf.get(TIMEOUT_CONF, "5"))
    return LiveProvider(http_fetcher(endpoint, key, timeout), partitions)


def live_metadata_fetch(spark: SparkSession, data_dir: str, budget: int = schemas.DEFAULT_BUDGET) -> DataFrame:
    """One budgeted run asked of the live metadata service; the log rows it appended.

    A request that times out or cannot connect becomes a failed row, like a
    refused lookup, and is not retried by later runs.  Without an API key in
    the session nothing is asked and nothing is logged.
    """
    if not spark.conf.get(API_KEY_CONF, ""):
        return _empty_run(spark)
    src = inputs(spark, data_dir)
    run = run_enrichment(src.catalogue(), _job_log(spark, src), live_provider(spark), budget)
    return run.rows.select(*RUN_COLUMNS) if run.rows is not None else _empty_run(spark)


ENRICHMENT_RUN_COUNTS_SQL = sql.with_ctes(*sql.run_ctes(1000)) + """
SELECT (SELECT count(*) FROM lookup_cache) AS cached_before,
       (SELECT count(*) FROM pending) AS pending,
       (SELECT count(*) FROM new_rows) AS attempted,
       (SELECT count(*) FROM new_rows WHERE status = 'success') AS succeeded,
       (SELECT count(*) FROM lookup_cache) + (SELECT count(*) FROM new_rows) AS cached_after
"""
