"""Fixed schemas of the inputs, the lookup log and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Input: one row per catalogue line.
CATALOGUE = T.StructType([
    T.StructField("movieId", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("src_order", T.LongType()),
])

# Input: one row per delivered rating event.
RATINGS = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

# The eight looked-up metadata columns, in load order.
PAYLOAD = T.StructType([
    T.StructField("imdb_id", T.StringType()),
    T.StructField("director", T.StringType()),
    T.StructField("plot", T.StringType()),
    T.StructField("box_office", T.StringType()),
    T.StructField("poster_url", T.StringType()),
    T.StructField("runtime_minutes", T.StringType()),
    T.StructField("metascore", T.IntegerType()),
    T.StructField("imdb_rating", T.DoubleType()),
])
PAYLOAD_COLUMNS = [f.name for f in PAYLOAD.fields]
PAYLOAD_TEXT_COLUMNS = [f.name for f in PAYLOAD.fields if isinstance(f.dataType, T.StringType)]

# The append-only lookup log: one row per lookup attempt.
LOOKUP_ROW = T.StructType(
    [
        T.StructField("movieId", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_year", T.IntegerType()),
        T.StructField("status", T.StringType()),
    ]
    + PAYLOAD.fields
)
CACHE = T.StructType(
    LOOKUP_ROW.fields
    + [
        T.StructField("run_id", T.LongType()),
        T.StructField("src_order", T.LongType()),
    ]
)
CACHE_COLUMNS = [f.name for f in CACHE.fields]

# What the metadata provider answered, one row per lookup key.
RESPONSES = T.StructType([
    T.StructField("lookup_title", T.StringType()),
    T.StructField("lookup_year", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Warehouse tables.
MOVIES = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_year", T.IntegerType()),
    ]
    + PAYLOAD.fields
)
MOVIES_NORMALIZED = T.StructType(
    MOVIES.fields
    + [
        T.StructField("box_office_usd", T.LongType()),
        T.StructField("runtime_min", T.IntegerType()),
    ]
)
GENRES = T.StructType([
    T.StructField("genre_id", T.IntegerType()),
    T.StructField("genre_name", T.StringType()),
])
MOVIE_GENRES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("genre_id", T.IntegerType()),
])
WAREHOUSE_RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

WAREHOUSE_TABLES = {
    "movies": MOVIES,
    "genres": GENRES,
    "movie_genres": MOVIE_GENRES,
    "ratings": WAREHOUSE_RATINGS,
}

# Columns the warehouse schema declares NOT NULL, per table.
REQUIRED_COLUMNS = [
    ("movies", "movie_id"),
    ("movies", "title"),
    ("genres", "genre_id"),
    ("genres", "genre_name"),
    ("movie_genres", "movie_id"),
    ("movie_genres", "genre_id"),
    ("ratings", "user_id"),
    ("ratings", "movie_id"),
    ("ratings", "rating"),
    ("ratings", "timestamp"),
]

# Sentinel values of the source formats.
NO_GENRES = "(no genres listed)"
GENRE_DELIMITER = "|"
PROVIDER_MISSING = "N/A"
STATUS_SUCCESS = "success"
STATUS_FAILED = "failed"
DEFAULT_BUDGET = 1000


def ddl(schema: T.StructType) -> str:
    """Column list of ``schema`` as SQL DDL text."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
