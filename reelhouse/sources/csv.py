"""Headed CSV ingest with quarantine, and the lookup log's CSV import and export.

Columns always bind by header name.  Files are grouped by their own header,
and each group is read with a schema laid out in that order, so files whose
columns stand in different orders land in the right fields together.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import schemas
from reelhouse.session import ensure_checkpoint_dir
from reelhouse.sources.tables import conform

CORRUPT = "_corrupt_record"
# What a catalogue file holds; the file order is derived.
CATALOGUE_FIELDS = T.StructType([f for f in schemas.CATALOGUE.fields if f.name != "src_order"])
# Tokens that a CSV lookup log uses for a missing value.
CACHE_NULL_TOKENS = ["", "NA", "N/A", "NULL", "NaN"]

# Dialect shared by every reader and writer: RFC 4180 quoting, with quotes
# escaped by doubling, and white space kept as written.
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


@dataclass
class CsvRead:
    """All lines of a CSV read: typed columns, and for a refused line its ``reason``, ``raw_text`` and ``file``."""

    checked: DataFrame
    schema: T.StructType

    @property
    def rows(self) -> DataFrame:
        """The good lines."""
        return conform(self.checked.where("reason IS NULL"), self.schema)

    @property
    def quarantine(self) -> DataFrame:
        """The refused lines with their text as it stands in the file."""
        order = [c for c in self.checked.columns if c == "src_order"]
        return self.checked.where("reason IS NOT NULL").select("raw_text", "reason", "file", *order)


HEADER_READERS = 32  # files whose first lines are read at a time


def _first_line(spark: SparkSession, file: str) -> tuple[str, str]:
    """A file's path and its first line; only the beginning of the file is read."""
    jvm = spark._jvm
    path, conf = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)), spark._jsc.hadoopConfiguration()
    stream = path.getFileSystem(conf).open(path)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
        text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
        return path.toString(), jvm.java.io.BufferedReader(text).readLine() or ""
    finally:
        stream.close()


def files_by_header(spark: SparkSession, path: str) -> list[tuple[list[str], list[str]]]:
    """The column names of each header among the CSV files under ``path``, and the files that have it."""
    files = sorted(spark.read.text(path).inputFiles())
    groups: dict[str, list[str]] = {}
    with ThreadPoolExecutor(HEADER_READERS) as readers:
        for file, head in readers.map(lambda f: _first_line(spark, f), files):
            groups.setdefault(head.removeprefix("\ufeff"), []).append(file)
    return [(next(csv.reader([head]), []), files) for head, files in groups.items()]


def _read_by_header(spark: SparkSession, path: str, types: T.StructType, multiline: bool) -> DataFrame:
    """The columns of ``types`` from all files, the text of lines that do not parse, and each line's place."""
    groups = files_by_header(spark, path) or [(types.names, [])]
    by_name = {f.name: f.dataType for f in types.fields}
    parts = []
    for header, files in groups:
        laid_out = T.StructType([T.StructField(name, by_name.get(name, T.StringType())) for name in [*header, CORRUPT]])
        read = (
            spark.read.schema(laid_out)
            .options(**READ_OPTIONS)
            .option("multiLine", str(multiline).lower())
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT)
            .csv(path if len(groups) == 1 else files)
        )
        held = [F.col(f"`{f.name}`") if f.name in header else F.lit(None).cast(f.dataType).alias(f.name) for f in types.fields]
        parts.append(read.select(
            *held, CORRUPT, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_pos"),
        ))
    return reduce(DataFrame.unionByName, parts)


def with_file_order(df: DataFrame, column: str = "src_order") -> DataFrame:
    """Add a BIGINT that ascends in file order: by file path, then split, then line.

    Each file split is read by one task in line order, so the position within
    a split comes from ``monotonically_increasing_id``.  The splits themselves
    are ranked by (file path, block start); that table has one row per split.
    """
    splits = df.groupBy("_file", "_block").agg(F.min("_pos").alias("_base"))
    splits = splits.withColumn("_split", F.row_number().over(Window.orderBy("_file", "_block")) - 1)
    ordered = df.join(splits, ["_file", "_block"])
    order = F.shiftleft(F.col("_split").cast("long"), 40) + (F.col("_pos") - F.col("_base"))
    return ordered.withColumn(column, order).drop("_block", "_pos", "_base", "_split")


def _checked(typed: DataFrame, fields: list[str], ids: list[str]) -> DataFrame:
    """``typed`` with the reason for refusing a line: ``bad_id`` or ``bad_value``, null if it is good."""
    no_id = reduce(Column.__or__, [F.col(c).isNull() for c in ids])
    reason = F.when(no_id, "bad_id").when(F.col(CORRUPT).isNotNull(), "bad_value")
    rebuilt = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in fields])
    text = F.when(reason.isNotNull(), F.coalesce(F.col(CORRUPT), rebuilt))
    return typed.withColumns({"reason": reason, "raw_text": text}).withColumnRenamed("_file", "file").drop(CORRUPT, "_block", "_pos")


def read_catalogue_csv(spark: SparkSession, path: str, multiline: bool = True) -> CsvRead:
    """Catalogue lines from headed CSV (movieId, title, genres) in file order.

    Quoted commas, doubled quotes and embedded newlines stay intact; empty
    fields are null.  Lines whose movieId is not an integer are refused.
    ``multiline`` makes each file one split; turn it off for a very large
    catalogue whose titles hold no line breaks.  The files are read once, into
    a checkpoint, as finding the order of the lines takes a second look.
    """
    ensure_checkpoint_dir(spark)
    typed = with_file_order(_read_by_header(spark, path, CATALOGUE_FIELDS, multiline).checkpoint())
    return CsvRead(_checked(typed, ["movieId", "title", "genres"], ["movieId"]), schemas.CATALOGUE)


def read_ratings_csv(spark: SparkSession, path: str) -> CsvRead:
    """Rating events from headed CSV files (userId, movieId, rating, timestamp), unfiltered.

    Files stay splittable.  Lines whose ids are not integers, or whose
    non-empty rating or timestamp does not parse, are refused.
    """
    typed = _read_by_header(spark, path, schemas.RATINGS, multiline=False)
    return CsvRead(_checked(typed, schemas.RATINGS.fieldNames(), ["userId", "movieId"]), schemas.RATINGS)


def store_checked(read: CsvRead, folder: str) -> CsvRead:
    """The same lines written under ``folder`` in one pass over the files, and read from there.

    Good and refused lines share the files: to part them, each task would have
    to sort all of its lines first.
    """
    read.checked.write.mode("errorifexists").parquet(folder)
    return CsvRead(read.checked.sparkSession.read.schema(read.checked.schema).parquet(folder), read.schema)


def _null_tokens(c: Column, tokens: list[str]) -> Column:
    return F.when(~c.isin(tokens), c)


def _parse(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        # Integers may have been written in decimal form, such as 1995.0.
        return text.try_cast("decimal(38,6)").cast(dtype)
    if isinstance(dtype, T.StringType):
        return text
    return text.try_cast(dtype)


def read_cache_csv(spark: SparkSession, path: str, null_tokens: list[str] | None = None) -> DataFrame:
    """Import a lookup log written as headed CSV, in any column order.

    Every column is read as text, the missing-value tokens become null,
    integers are parsed through decimal form, and absent payload columns are
    filled with nulls, so the result always has the full log schema.
    """
    tokens = CACHE_NULL_TOKENS if null_tokens is None else null_tokens
    raw = _read_by_header(spark, path, T.StructType([T.StructField(c, T.StringType()) for c in schemas.CACHE_COLUMNS]), multiline=True)
    return raw.select([_parse(_null_tokens(F.col(f.name), tokens), f.dataType).alias(f.name) for f in schemas.CACHE.fields])


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", most_rows: int = 0) -> None:
    """Write headed CSV with quoted fields, at most ``most_rows`` a file if given; the target folder must be new by default."""
    df.write.mode(mode).options(**WRITE_OPTIONS).option("maxRecordsPerFile", most_rows).csv(path)


def write_cache_csv(cache: DataFrame, path: str) -> None:
    """Export the lookup log as headed CSV that ``read_cache_csv`` reads back."""
    write_csv(conform(cache, schemas.CACHE), path)
