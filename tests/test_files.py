"""CSV readers and the lookup log export, on small rows built here and on the input tables."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.plans import files
from reelhouse.sources import csv
from reelhouse.sources.tables import Inputs
from tests.helpers import data_dir


def test_cache_export_round_trip(spark):
    got = files.cache_csv_export(spark, data_dir("odd"))
    src = Inputs(spark, data_dir("odd")).cache()
    tokens = csv.CACHE_NULL_TOKENS
    expected = src.select(
        *[(F.when(~F.col(c).isin(tokens), F.col(c)) if t == "string" else F.col(c)).alias(c) for c, t in src.dtypes]
    )
    assert got.columns == src.columns
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))


def test_ratings_csv_quarantines_unparsable_lines(spark):
    root = tempfile.mkdtemp(prefix="ratings-csv-")
    path = os.path.join(root, "in")
    os.makedirs(path)
    # Made-up rating lines, some deliberately malformed.
    with open(os.path.join(path, "part-0.csv"), "w") as f:
        f.write("movieId,userId,timestamp,rating\n")
        f.write("10,1,1300000000,4.5\n")
        f.write("11,2,,\n")
        f.write("x,3,1300000000,3.0\n")
        f.write("12,4,1300000000,abc\n")
        f.write("13,5,1300000000,10\n")
    rows = files.ingest_ratings_csv(spark, path, os.path.join(root, "quarantine"))
    got = sorted(tuple(r) for r in rows.select("userId", "movieId", "rating", "timestamp").collect())
    assert got == [(1, 10, 4.5, 1300000000), (2, 11, None, None), (5, 13, 10.0, 1300000000)]
    bad = spark.read.parquet(os.path.join(root, "quarantine")).collect()
    assert len(bad) == 2


def test_catalogue_csv_keeps_quoted_text_and_order(spark):
    root = tempfile.mkdtemp(prefix="catalogue-csv-")
    path = os.path.join(root, "in")
    os.makedirs(path)
    # Made-up catalogue lines with quoting, embedded newlines and a bad id.
    with open(os.path.join(path, "part-0.csv"), "w") as f:
        f.write('title,genres,movieId\n')
        f.write('"Heat, The (1995)",Action|Crime,5\n')
        f.write('"Say ""Hi"" (2001)",Comedy,3\n')
        f.write('"Two\nLines (1990)",,7\n')
        f.write('Broken (1999),Drama,seven\n')
    rows = files.ingest_catalogue_csv(spark, path, os.path.join(root, "quarantine"))
    got = [tuple(r) for r in rows.orderBy("src_order").select("movieId", "title", "genres").collect()]
    assert got == [(5, "Heat, The (1995)", "Action|Crime"), (3, 'Say "Hi" (2001)', "Comedy"), (7, "Two\nLines (1990)", None)]
    assert spark.read.parquet(os.path.join(root, "quarantine")).count() == 1
    assert rows.schema == schemas.CATALOGUE


TEXT = st.text(
    alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"),
    min_size=1, max_size=40,
)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(-2**40, 2**40), TEXT, st.one_of(st.none(), TEXT)), min_size=1, max_size=40))
def test_catalogue_csv_round_trip_of_generated_text(spark, lines):
    # Generated titles and genre lists: commas, quotes, line breaks and any script may appear.
    root = tempfile.mkdtemp(prefix="catalogue-gen-")
    df = spark.createDataFrame([(i, t, g) for i, t, g in lines], "movieId long, title string, genres string")
    csv.write_csv(df.coalesce(1), os.path.join(root, "in"))
    rows = files.ingest_catalogue_csv(spark, os.path.join(root, "in"), os.path.join(root, "quarantine"))
    got = [tuple(r) for r in rows.orderBy("src_order").select("movieId", "title", "genres").collect()]
    assert got == [(i, t, g) for i, t, g in lines]
