"""Data-quality audits of the built warehouse tables: keys, required columns, references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse import schemas

# Declared primary and unique keys: (table, key columns).
DECLARED_KEYS = [
    ("movies", ["movie_id"]),
    ("movies", ["imdb_id"]),
    ("genres", ["genre_id"]),
    ("genres", ["genre_name"]),
    ("movie_genres", ["movie_id", "genre_id"]),
]
# Declared foreign keys: (child table, child column, parent table, parent column).
DECLARED_REFERENCES = [
    ("movie_genres", "movie_id", "movies", "movie_id"),
    ("movie_genres", "genre_id", "genres", "genre_id"),
    ("ratings", "movie_id", "movies", "movie_id"),
]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Every declared key value held by more than one row, with its row count."""
    parts = []
    for table, cols in DECLARED_KEYS:
        df = tables[table]
        non_null = df
        for c in cols:
            non_null = non_null.filter(F.col(c).isNotNull())
        repeated = non_null.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
        parts.append(
            repeated.select(
                F.lit(table).alias("table_name"),
                F.lit(",".join(cols)).alias("key_name"),
                F.concat_ws(",", *[F.col(c).cast("string") for c in cols]).alias("key_value"),
                "n",
            )
        )
    return _union(parts)


def audit_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count of every required column; one row per column, zero included."""
    parts = []
    for table in dict.fromkeys(t for t, _ in schemas.REQUIRED_COLUMNS):
        cols = [c for t, c in schemas.REQUIRED_COLUMNS if t == table]
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(
            counts.unpivot([], cols, "column_name", "n").select(
                F.lit(table).alias("table_name"), "column_name", F.col("n").cast("long").alias("n")
            )
        )
    return _union(parts)


def audit_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows, repeats included, whose non-null reference matches no parent row.

    Child rows are first counted per referenced key (a combinable aggregate),
    so a key referenced by a large share of all rows costs one row per task
    before the anti join, and the join sees one row per distinct key.
    """
    parts = []
    for child, child_col, parent, parent_col in DECLARED_REFERENCES:
        refs = (
            tables[child].select(F.col(child_col).alias("_k")).filter(F.col("_k").isNotNull())
            .groupBy("_k").agg(F.count(F.lit(1)).alias("_rows"))
        )
        keys = tables[parent].select(F.col(parent_col).alias("_k")).distinct()
        orphans = refs.join(keys, "_k", "left_anti")
        parts.append(
            orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("n")).select(
                F.lit(f"{child}.{child_col}").alias("child"), F.lit(f"{parent}.{parent_col}").alias("parent"), "n"
            )
        )
    return _union(parts)
