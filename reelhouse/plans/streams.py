"""Streaming jobs of ``(spark, data_dir)``: the input rating events read as a stream.

Each job runs its stream to the end of the available input with a new
checkpoint and output folder in the work area, then returns the table the
stream maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse import schemas
from reelhouse.plans.common import inputs
from reelhouse.plans.enrichment import RUN_COLUMNS, ResponseTable
from reelhouse.session import work_area
from reelhouse.sources.lookup_log import LookupLog
from reelhouse.sources.tables import CACHE_TABLE, CATALOGUE_TABLE, RATINGS_TABLE
from reelhouse.streaming import enrichment as se
from reelhouse.streaming import ratings as sr


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    root = work_area(spark, name)
    return f"{root}/table", f"{root}/checkpoint"


def _arrivals(data_dir: str, table: str) -> str:
    """A table's path for a stream: as a pattern it may name a single file as well as a folder of files."""
    return f"{data_dir.rstrip('/')}/{{{table}}}.parquet"


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.rating_events(spark, _arrivals(data_dir, RATINGS_TABLE))


def streaming_ratings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings table built by appending the streamed rating events."""
    table, checkpoint = _folders(spark, "stream-ingest")
    return sr.ingest_ratings(_events(spark, data_dir), table, checkpoint)


def streaming_rating_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating event stored once, however often it is delivered."""
    table, checkpoint = _folders(spark, "stream-distinct")
    return sr.ingest_distinct_ratings(_events(spark, data_dir), table, checkpoint)


def streaming_film_rating_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-film rating totals kept up to date by the stream."""
    table, checkpoint = _folders(spark, "stream-film-totals")
    return sr.film_rating_totals(_events(spark, data_dir), table, checkpoint)


def streaming_daily_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating events per UTC day of their own timestamp, late events in their true day."""
    table, checkpoint = _folders(spark, "stream-daily")
    return sr.daily_rating_counts(_events(spark, data_dir), table, checkpoint)


def streaming_genre_rating_stats(spark: SparkSession, data_dir: str, min_ratings: int = 50) -> DataFrame:
    """The genre rating report maintained live over the streamed events."""
    table, checkpoint = _folders(spark, "stream-genres")
    catalogue = inputs(spark, data_dir).catalogue()
    return sr.genre_rating_stats(_events(spark, data_dir), catalogue, table, checkpoint, min_ratings)


def streaming_catalogue_enrichment(spark: SparkSession, data_dir: str, budget: int = schemas.DEFAULT_BUDGET) -> DataFrame:
    """Catalogue lines streamed in and looked up within a budget per run until none is pending; the log rows appended."""
    root = work_area(spark, "stream-enrichment")
    src = inputs(spark, data_dir)
    log = LookupLog(spark, f"{root}/lookup-log", seed=src.path(CACHE_TABLE))
    lines = se.catalogue_lines(spark, _arrivals(data_dir, CATALOGUE_TABLE))
    provider = ResponseTable(src.responses())
    query = se.start_catalogue_enrichment(lines, log, provider, f"{root}/staged", f"{root}/checkpoint", budget)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    se.finish_backlog(spark, log, provider, f"{root}/staged", budget)
    seed_runs = src.cache().select("run_id").distinct()
    return log.read().join(seed_runs, "run_id", "left_anti").select(*RUN_COLUMNS)
