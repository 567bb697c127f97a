"""Jobs that load the warehouse: full refresh, idempotent reload, films table variants, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.operators import films as fl
from reelhouse.operators import reports as rp
from reelhouse.plans import sql
from reelhouse.plans.common import films_table, inputs, union_all
from reelhouse.plans.enrichment import ResponseTable
from reelhouse.plans.loader import full_refresh, warehouse_row_counts
from reelhouse.session import work_area
from reelhouse.sources.lookup_log import LookupLog
from reelhouse.sources.tables import CACHE_TABLE, Inputs
from reelhouse.sources.warehouse import Warehouse


def new_load(spark: SparkSession, src: Inputs, name: str) -> tuple[LookupLog, Warehouse]:
    """A fresh lookup log (seeded with the input log) and warehouse in the work area."""
    root = work_area(spark, name)
    return LookupLog(spark, f"{root}/lookup-log", seed=src.path(CACHE_TABLE)), Warehouse(spark, f"{root}/warehouse")


def full_refresh_load(spark: SparkSession, data_dir: str, budget: int = schemas.DEFAULT_BUDGET) -> DataFrame:
    """One whole loader run: a budgeted enrichment run, then the four tables replaced; the films table."""
    src = inputs(spark, data_dir)
    log, warehouse = new_load(spark, src, "full-refresh")
    return full_refresh(src.catalogue(), src.ratings(), log, ResponseTable(src.responses()), warehouse, budget)


_GROWN_FIRST_SUCCESS = """first_success AS (
    SELECT * FROM (SELECT * FROM lookup_cache UNION ALL BY NAME SELECT * FROM new_rows)
    WHERE status = 'success'
    QUALIFY row_number() OVER (PARTITION BY movieId ORDER BY run_id, src_order) = 1
)"""

FULL_REFRESH_LOAD_SQL = sql.with_ctes(*sql.run_ctes(1000), _GROWN_FIRST_SUCCESS, sql.MOVIES) + "SELECT * FROM movies"


def replace_tables_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse twice without new lookups; row counts after the second load."""
    src = inputs(spark, data_dir)
    log, warehouse = new_load(spark, src, "reload")
    for _ in range(2):
        full_refresh(src.catalogue(), src.ratings(), log, ResponseTable(src.responses()), warehouse, budget=0)
    return warehouse_row_counts(warehouse)


def enriched_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The films table from the input log, without new lookups."""
    return films_table(inputs(spark, data_dir))


ENRICHED_MOVIES_SQL = sql.with_ctes(sql.FIRST_SUCCESS, sql.MOVIES) + "SELECT * FROM movies"


def normalized_movies_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The films table with box office in dollars and runtime in minutes, stored whole."""
    src = inputs(spark, data_dir)
    warehouse = Warehouse(spark, work_area(spark, "normalized-movies"), tables={"movies": schemas.MOVIES_NORMALIZED})
    warehouse.ensure_tables()
    warehouse.replace("movies", fl.normalized_movies(films_table(src)))
    return warehouse.table("movies")


NORMALIZED_MOVIES_TABLE_SQL = sql.with_ctes(sql.FIRST_SUCCESS, sql.MOVIES) + """
SELECT *,
       CASE WHEN regexp_matches(replace(replace(box_office, '$', ''), ',', ''), '^[0-9]+$')
            THEN TRY_CAST(replace(replace(box_office, '$', ''), ',', '') AS BIGINT) END AS box_office_usd,
       CASE WHEN regexp_matches(runtime_minutes, '^[0-9]+ min$')
            THEN TRY_CAST(regexp_extract(runtime_minutes, '^([0-9]+) min$', 1) AS INTEGER) END AS runtime_min
FROM movies
"""


def merge_run_into_movies(warehouse: Warehouse, catalogue: DataFrame, cache: DataFrame, run_id: int) -> None:
    """Insert the films that ``run_id`` found first; films already stored stay as they are.

    Only the run's own rows are read from the log.  Merging a run again adds
    nothing.
    """
    found = fl.first_success_per_film(cache.filter(F.col("run_id") == run_id))
    stored = warehouse.table("movies").select(F.col("movie_id").alias("movieId")).distinct()
    warehouse.insert("movies", fl.enriched_movies(catalogue, found.join(stored, "movieId", "left_anti")))


def incremental_movies_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the films table without the log's last run, then upsert that run into it."""
    src = inputs(spark, data_dir)
    cache, catalogue = src.cache(), src.catalogue()
    last = cache.agg(F.max("run_id")).first()[0]
    warehouse = Warehouse(spark, work_area(spark, "movies-merge"), tables={"movies": schemas.MOVIES})
    warehouse.ensure_tables()
    earlier = cache.filter(F.col("run_id") < last) if last is not None else cache
    warehouse.replace("movies", fl.enriched_movies(catalogue, fl.first_success_per_film(earlier)))
    if last is not None:
        merge_run_into_movies(warehouse, catalogue, cache, last)
    return warehouse.table("movies")


INCREMENTAL_MOVIES_MERGE_SQL = ENRICHED_MOVIES_SQL



def warehouse_version_retention(spark: SparkSession, data_dir: str, budget: int = schemas.DEFAULT_BUDGET,
                                loads: int = 4, keep: int = 2) -> DataFrame:
    """Some loads in a row, of which the newest stay readable: the row counts of each kept load's tables."""
    src = inputs(spark, data_dir)
    log, warehouse = new_load(spark, src, "retention")
    for _ in range(loads):
        full_refresh(src.catalogue(), src.ratings(), log, ResponseTable(src.responses()), warehouse, budget)
        warehouse.free_loads(keep)
    return union_all([
        warehouse.row_counts(n).select(F.lit(n).alias("load_no"), "table_name", F.col("row_count").cast("long").alias("row_count"))
        for n in sorted(warehouse.kept_loads())
    ])


REPORT_COLUMNS = ["report", "rank", "label", "average_rating", "n_main", "n_ratings"]


def _ranked(df: DataFrame, report: str, order: list, label, avg, n_main, n_ratings) -> DataFrame:
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return df.select(
        F.lit(report).alias("report"), rank.alias("rank"), label.cast("string").alias("label"),
        avg.cast("double").alias("average_rating"), n_main.cast("long").alias("n_main"),
        n_ratings.cast("long").alias("n_ratings"),
    )


def report_suite_over(warehouse: Warehouse) -> DataFrame:
    """The four fixed reports over the stored warehouse tables, tagged q1 to q4 and ranked.

    Each report is already cut to a handful of rows (a top-k or one row per
    qualifying year) before it is ranked.
    """
    movies, ratings = warehouse.table("movies"), warehouse.table("ratings")
    links = warehouse.table("movie_genres").join(warehouse.table("genres"), "genre_id").select("movie_id", "genre_name")
    q1 = rp.top_movie(rp.movie_rating_stats(movies, ratings, 5))
    q2 = rp.top_genres(rp.genre_rating_stats(links, ratings, 50), 5)
    q3 = rp.top_director(rp.director_movie_counts(movies))
    q4 = rp.ratings_by_year(movies, ratings, 10)
    none = F.lit(None)
    return union_all([
        _ranked(q1, "q1", [F.desc("average_rating")], F.col("title"), F.col("average_rating"), F.col("rating_count"), none),
        _ranked(q2, "q2", [F.desc("average_rating"), "genre_name"], F.col("genre_name"), F.col("average_rating"),
                F.col("total_ratings"), none),
        _ranked(q3, "q3", [F.desc("movie_count")], F.col("director"), none, F.col("movie_count"), none),
        _ranked(q4, "q4", ["release_year"], F.col("release_year"), F.col("average_rating"), F.col("movie_count"),
                F.col("total_ratings")),
    ])


def report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse without new lookups, then run the four reports over it."""
    src = inputs(spark, data_dir)
    log, warehouse = new_load(spark, src, "report-suite")
    full_refresh(src.catalogue(), src.ratings(), log, ResponseTable(src.responses()), warehouse, budget=0)
    return report_suite_over(warehouse)


class LoadStopped(RuntimeError):
    """Raised to stop a load part-way, as a lost driver or a cancelled job would."""


def stop_after(tables: int):
    """A progress hook that stops the load once ``tables`` tables are written (0: after the lookup run)."""
    done = []

    def hook(name: str) -> None:
        if name != "lookup_log":
            done.append(name)
        if len(done) >= tables:
            raise LoadStopped(f"stopped after writing {', '.join(done) or 'no table'}")

    return hook


def interrupted_load_recovery(spark: SparkSession, data_dir: str, budget: int = schemas.DEFAULT_BUDGET,
                              stop_after_tables: int = 2) -> DataFrame:
    """A full refresh stopped after some tables are written, then finished by a rerun; row counts.

    The rerun finds the unfinished load in the load journal, reuses its run
    (the lookup log already holds that run's rows, so nothing is asked
    again) and replaces every table whole.
    """
    src = inputs(spark, data_dir)
    log, warehouse = new_load(spark, src, "recovery")
    provider = ResponseTable(src.responses())
    try:
        full_refresh(src.catalogue(), src.ratings(), log, provider, warehouse, budget,
                     on_progress=stop_after(stop_after_tables))
    except LoadStopped:
        pass
    full_refresh(src.catalogue(), src.ratings(), log, provider, warehouse, budget)
    return warehouse_row_counts(warehouse)
