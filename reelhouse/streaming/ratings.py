"""Streaming rating jobs: ingest, per-film totals, daily counts and the live genre report.

Rating events arrive as Parquet files in a folder.  Every job keeps its
progress in a checkpoint folder, so it can be stopped at any point and
started again with the same folders: each file is processed exactly once.
The jobs run with ``availableNow`` triggers by default, processing what has
arrived and then stopping; a long-running deployment passes a processing-time
``trigger`` to the same functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelhouse import schemas
from reelhouse.functions.columns import rounded_mean
from reelhouse.operators import genres as g
from reelhouse.operators.ratings import conform_ratings
from reelhouse.sources.commit_log import CommitLog

# Process what has arrived, then stop; pass e.g. {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW = {"availableNow": True}


def rating_events(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The rating event files in ``folder`` as an unbounded stream with the fixed input schema."""
    reader = spark.readStream.schema(schemas.RATINGS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- ingest -------------------------------------------------------------------

def start_ratings_ingest(
    events: DataFrame, table_path: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append each micro-batch, conformed to the ratings table, to Parquet at ``table_path``.

    The file sink records every committed batch in its own log next to the
    data, so a replayed batch is never written twice and readers only see
    committed files.
    """
    return (
        conform_ratings(events)
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def ingest_ratings(events: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Run the ingest over everything that has arrived; the ratings table as it stands."""
    _finish(start_ratings_ingest(events, table_path, checkpoint))
    return events.sparkSession.read.parquet(table_path)


# --- ingest without repeats ------------------------------------------------------

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_distinct_ingest(
    events: DataFrame, table_path: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append each distinct event once to Parquet at ``table_path``, however late it is delivered again.

    Every event seen is remembered in the state store, as a repeat may come at
    any time.  The state grows with the table; it is dealt over the shuffle
    partitions and kept on the executors' disks, not in their memory.
    """
    conf = events.sparkSession.conf
    earlier = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ON_DISK)  # a query keeps the setting it was started with
    try:
        return (
            events.dropDuplicates(schemas.RATINGS.fieldNames())
            .writeStream.format("parquet")
            .option("path", table_path)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(**(trigger or AVAILABLE_NOW))
            .start()
        )
    finally:
        conf.set(STATE_STORE, earlier)


def ingest_distinct_ratings(events: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Run the ingest over everything that has arrived; the distinct events stored so far."""
    _finish(start_distinct_ingest(events, table_path, checkpoint))
    return events.sparkSession.read.schema(schemas.RATINGS).parquet(table_path)


# --- per-film totals ----------------------------------------------------------

FILM_TOTALS = T.StructType([
    T.StructField("movieId", T.LongType()),
    T.StructField("rows", T.LongType()),
    T.StructField("rating_count", T.LongType()),
    T.StructField("rating_sum", T.DoubleType()),
])


def start_film_totals(
    events: DataFrame, table_path: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Running per-film totals held in the streaming state store.

    The aggregation is combinable, so each task reduces its rows per film
    before the shuffle into the state store; a film holding a large share of
    all events costs one partial row per task.  Every micro-batch emits the
    films it changed, and those rows are logged under the batch id.
    """
    totals = events.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("rating").alias("rating_count"),
        F.coalesce(F.sum("rating"), F.lit(0.0)).alias("rating_sum"),
    )
    log = CommitLog(events.sparkSession, table_path)
    return (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: log.write(df, batch_id))
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def film_totals_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest totals of every film: its row from the newest batch that changed it."""
    changes = CommitLog(spark, table_path).read(FILM_TOTALS)
    latest = changes.groupBy("movieId").agg(
        F.max_by(F.struct("rows", "rating_count", "rating_sum"), F.col("batch_id")).alias("t")
    )
    return latest.select(
        "movieId", "t.rows", "t.rating_count", "t.rating_sum",
        F.try_divide(F.col("t.rating_sum"), F.col("t.rating_count")).alias("average_rating"),
    )


def film_rating_totals(events: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    _finish(start_film_totals(events, table_path, checkpoint))
    return film_totals_table(events.sparkSession, table_path)


# --- daily counts ---------------------------------------------------------------

DAY_USERS = T.StructType([
    T.StructField("day_start", T.TimestampType()),
    T.StructField("userId", T.LongType()),
    T.StructField("events", T.LongType()),
    T.StructField("rated", T.LongType()),
])


def _day_users(df: DataFrame) -> DataFrame:
    """Per UTC day of the event's own timestamp and user: events and rated events."""
    day = F.timestamp_seconds(F.floor(F.col("timestamp") / 86_400) * 86_400)
    return (
        df.filter(F.col("timestamp").isNotNull())
        .groupBy(day.alias("day_start"), "userId")
        .agg(F.count(F.lit(1)).alias("events"), F.count("rating").alias("rated"))
    )


def start_daily_counts(
    events: DataFrame, table_path: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Log each micro-batch's per-(day, user) partial counts under its batch id.

    Days are taken from the event timestamp, not arrival, and no watermark
    closes a day, so an event that arrives months late still lands in its own
    day.  Distinct users per day need the (day, user) pairs of every batch,
    which is what the log keeps; the final count merges them.
    """
    log = CommitLog(events.sparkSession, table_path)
    return (
        events.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: log.write(_day_users(df), batch_id))
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def daily_counts_table(spark: SparkSession, table_path: str) -> DataFrame:
    partials = CommitLog(spark, table_path).read(DAY_USERS)
    return partials.groupBy("day_start").agg(
        F.sum("events").alias("events"),
        F.sum("rated").alias("rated"),
        F.count_distinct("userId").alias("users"),
    )


def daily_rating_counts(events: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    _finish(start_daily_counts(events, table_path, checkpoint))
    return daily_counts_table(events.sparkSession, table_path)


# --- live genre report ------------------------------------------------------------

GENRE_STATE = T.StructType([
    T.StructField("genre_name", T.StringType()),
    T.StructField("total_ratings", T.LongType()),
    T.StructField("rating_sum", T.DoubleType()),
])


def _genre_partial(batch: DataFrame, links: DataFrame) -> DataFrame:
    """One batch's per-genre rating counts and sums: per film first, then fanned out to genres."""
    per_film = batch.groupBy(F.col("movieId").alias("movie_id")).agg(
        F.count("rating").alias("n"), F.coalesce(F.sum("rating"), F.lit(0.0)).alias("s")
    )
    return links.join(per_film, "movie_id").groupBy("genre_name").agg(
        F.sum("n").alias("total_ratings"), F.sum("s").alias("rating_sum")
    )


LINKS = T.StructType([T.StructField("movie_id", T.LongType()), T.StructField("genre_name", T.StringType())])


def _stored_links(catalogue: DataFrame, path: str) -> DataFrame:
    """The (movie_id, genre_name) links of the catalogue, written once under ``path``."""
    store = CommitLog(catalogue.sparkSession, path)
    store.write(g.genre_links(g.explode_genres(catalogue)), 0)
    return store.read(LINKS).drop("batch_id")


def start_genre_stats(
    events: DataFrame, catalogue: DataFrame, table_path: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep per-genre totals as a versioned state table, one version per micro-batch.

    A batch reads the state its predecessor committed, adds its own partial
    counts and commits the result as the next version.  The genre vocabulary
    is small, so each version is small; the heavy work per batch is the
    per-film reduction of the new events.
    """
    spark = events.sparkSession
    links = _stored_links(catalogue, f"{table_path}/links")
    log = CommitLog(spark, f"{table_path}/state")

    def merge(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        partial = _genre_partial(batch, links)
        previous = log.latest_before(batch_id)
        if previous is not None:
            state = log.read(GENRE_STATE).filter(F.col("batch_id") == previous).drop("batch_id")
            partial = state.unionByName(partial).groupBy("genre_name").agg(
                F.sum("total_ratings").alias("total_ratings"), F.sum("rating_sum").alias("rating_sum")
            )
        log.write(partial.select(*GENRE_STATE.fieldNames()), batch_id)

    return (
        events.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def genre_stats_table(spark: SparkSession, table_path: str, min_ratings: int = 50) -> DataFrame:
    """The genre report from the newest committed state version."""
    log = CommitLog(spark, f"{table_path}/state")
    state = log.read(GENRE_STATE)
    newest = state.agg(F.max("batch_id").alias("batch_id"))
    current = state.join(newest, "batch_id")
    return current.filter(F.col("total_ratings") >= min_ratings).select(
        "genre_name", rounded_mean(F.col("rating_sum"), F.col("total_ratings")).alias("average_rating"),
        "total_ratings",
    )


def genre_rating_stats(events: DataFrame, catalogue: DataFrame, table_path: str, checkpoint: str,
                       min_ratings: int = 50) -> DataFrame:
    _finish(start_genre_stats(events, catalogue, table_path, checkpoint))
    return genre_stats_table(events.sparkSession, table_path, min_ratings)
