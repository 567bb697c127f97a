"""The load that is run day after day with the same paths, and remembers what it has looked up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import schemas
from reelhouse.plans.enrichment import API_KEY_CONF, live_provider
from reelhouse.plans.loader import full_refresh
from reelhouse.sources import csv, storage
from reelhouse.sources.erasure import without_erased
from reelhouse.sources.lookup_log import LookupLog
from reelhouse.sources.tables import read_parquet
from reelhouse.sources.warehouse import Warehouse


def rejected_lines(spark: SparkSession, warehouse_path: str) -> DataFrame:
    """Every CSV line that loads into this warehouse have refused, with its source, reason, text and file."""
    return Warehouse(spark, warehouse_path).refused().drop("userId")


def _parsed(warehouse: Warehouse, source: str, path: str, schema: T.StructType, read_csv, folder: str) -> DataFrame:
    """A Parquet table, or CSV files parsed once into ``folder``; refused lines are added to the warehouse's."""
    if path.rstrip("/").endswith(".parquet"):
        return read_parquet(warehouse.spark, path, schema)
    read = csv.store_checked(read_csv(warehouse.spark, path), f"{folder}/{source}")
    rater = F.col("userId") if "userId" in read.checked.columns else F.lit(None).cast("long").alias("userId")
    refused = read.checked.where("reason IS NOT NULL").select(
        F.lit(source).alias("source"), "reason", F.col("raw_text").alias("line"), "file", rater
    )
    warehouse.keep_refused(without_erased(warehouse, refused))
    return read.rows


def load_from_files(
    spark: SparkSession,
    catalogue_path: str,
    ratings_path: str,
    log_path: str,
    warehouse_path: str,
    provider=None,
    budget: int = schemas.DEFAULT_BUDGET,
    earlier_log: str | None = None,
    keep: int = 2,
) -> DataFrame:
    """Look up the next pending films and rebuild the four tables; the films table.

    The catalogue and the ratings are headed CSV files, or Parquet where the
    path ends in ``.parquet``.  The lookup log and the warehouse live at the
    caller's paths: another call with the same paths, also from another
    session, goes on where the last one ended.  ``earlier_log`` names a
    Parquet lookup log to start from; pass it every time.  Without a
    ``provider`` the live one is asked, which needs an API key in the
    session; if there is none, nothing is sent, logged or loaded.

    CSV lines that do not parse are left out and kept in ``rejected_lines``.
    Raters who have been erased from the warehouse stay out.
    Of the loads that this process has made, the newest ``keep`` stay.
    """
    if provider is None:
        if not spark.conf.get(API_KEY_CONF, ""):
            raise ValueError(f"set {API_KEY_CONF} to the metadata provider's API key, or pass a provider")
        provider = live_provider(spark)
    warehouse = Warehouse(spark, warehouse_path)
    folder = storage.new_folder(warehouse.root, "parsed")
    try:
        catalogue = _parsed(warehouse, "catalogue", catalogue_path, schemas.CATALOGUE, csv.read_catalogue_csv, folder)
        ratings = _parsed(warehouse, "ratings", ratings_path, schemas.RATINGS, csv.read_ratings_csv, folder)
        films = full_refresh(catalogue, ratings, LookupLog(spark, log_path, seed=earlier_log), provider, warehouse, budget)
    finally:
        storage.remove(spark, folder)
    warehouse.free_loads(keep)
    return films
