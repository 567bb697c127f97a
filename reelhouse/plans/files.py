"""File jobs: CSV ingest with quarantine, and the lookup log's CSV export and import.

The ingest jobs take the folder of CSV files to read and a folder to write
the quarantined lines to; they return the typed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.plans.common import inputs
from reelhouse.session import work_area
from reelhouse.sources import csv


def ingest_catalogue_csv(spark: SparkSession, csv_path: str, quarantine_path: str) -> DataFrame:
    """Typed catalogue lines in file order; malformed lines are written to ``quarantine_path``."""
    read = csv.read_catalogue_csv(spark, csv_path)
    read.quarantine.write.mode("errorifexists").parquet(quarantine_path)
    return read.rows


def ingest_ratings_csv(spark: SparkSession, csv_path: str, quarantine_path: str) -> DataFrame:
    """Typed rating events, unfiltered; lines that do not parse are written to ``quarantine_path``."""
    read = csv.store_checked(csv.read_ratings_csv(spark, csv_path), work_area(spark, "parsed-ratings"))
    read.quarantine.write.mode("errorifexists").parquet(quarantine_path)
    return read.rows


def import_cache_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """The typed lookup log from a CSV export in any column order."""
    return csv.read_cache_csv(spark, csv_path)


def export_cache_csv(cache: DataFrame, csv_path: str) -> DataFrame:
    """Write the lookup log as headed CSV into a new folder and return what the import reads back."""
    csv.write_cache_csv(cache, csv_path)
    return csv.read_cache_csv(cache.sparkSession, csv_path)


def cache_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the input lookup log to CSV in a new work folder; the rows the import reads back."""
    return export_cache_csv(inputs(spark, data_dir).cache(), work_area(spark, "cache-export") + "/csv")
