"""Read the loader's Parquet inputs with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import schemas

# File names of the four inputs inside an input folder.
CATALOGUE_TABLE = "movie_catalog"
RATINGS_TABLE = "user_ratings"
CACHE_TABLE = "lookup_cache"
RESPONSES_TABLE = "lookup_responses"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name with its types; absent columns become nulls."""
    present = set(df.columns)
    return df.select(
        [
            (F.col(f"`{f.name}`").cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return conform(spark.read.parquet(path), schema)


class Inputs:
    """The four inputs of a load, stored as ``<name>.parquet`` inside one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def catalogue(self) -> DataFrame:
        return read_parquet(self.spark, self.path(CATALOGUE_TABLE), schemas.CATALOGUE)

    def ratings(self) -> DataFrame:
        return read_parquet(self.spark, self.path(RATINGS_TABLE), schemas.RATINGS)

    def cache(self) -> DataFrame:
        return read_parquet(self.spark, self.path(CACHE_TABLE), schemas.CACHE)

    def responses(self) -> DataFrame:
        return read_parquet(self.spark, self.path(RESPONSES_TABLE), schemas.RESPONSES)
