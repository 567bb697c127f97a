"""Loads and streams that go on where they stopped, on small made-up tables with results worked out by hand."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.operators.numbering import consecutive_ids
from reelhouse.operators.ratings import assign_rating_ids, film_rating_distribution
from reelhouse.plans import streams, warehouse_jobs
from reelhouse.plans.daily_load import load_from_files, rejected_lines
from reelhouse.plans.enrichment import ResponseTable
from reelhouse.sources import csv
from reelhouse.sources.lookup_log import LookupLog
from reelhouse.sources.warehouse import Warehouse

FOUND = json.dumps({"Response": "True", "Director": "Made Up", "imdbID": "tt1"})  # a made-up provider answer


def write_tables(spark, folder, films=5, files=3):
    """Made-up films 1 to n, all unknown to the log, each with an answer and one rating; tables are folders."""
    spark.createDataFrame([(i, f"Film {i} (2001)", "Drama", i) for i in range(1, films + 1)], schemas.CATALOGUE).repartition(
        files).write.parquet(f"{folder}/movie_catalog.parquet")
    spark.createDataFrame([(7, i, 4.0, 1_300_000_000) for i in range(1, films + 1)], schemas.RATINGS).repartition(
        files).write.parquet(f"{folder}/user_ratings.parquet")
    spark.createDataFrame([(f"Film {i}", 2001, 200, FOUND) for i in range(1, films + 1)], schemas.RESPONSES).write.parquet(
        f"{folder}/lookup_responses.parquet")
    spark.createDataFrame([], schemas.CACHE).write.parquet(f"{folder}/lookup_cache.parquet")


def test_streams_read_tables_of_many_files(spark, tmp_path):
    write_tables(spark, tmp_path)
    totals = streams.streaming_film_rating_totals(spark, str(tmp_path)).collect()
    assert sorted((r["movieId"], r["rows"]) for r in totals) == [(i, 1) for i in range(1, 6)]
    assert streams.streaming_ratings_ingest(spark, str(tmp_path)).count() == 5


def test_streaming_enrichment_asks_every_pending_film(spark, tmp_path):
    write_tables(spark, tmp_path)
    rows = streams.streaming_catalogue_enrichment(spark, str(tmp_path), budget=2).collect()
    assert sorted(r["movieId"] for r in rows) == [1, 2, 3, 4, 5]
    assert len({r["run_id"] for r in rows}) == 3


def test_calls_with_the_same_paths_go_on_with_the_next_films(spark, tmp_path):
    write_tables(spark, tmp_path)
    (tmp_path / "films").mkdir()
    (tmp_path / "films" / "a.csv").write_text("movieId,title,genres\n1,Film 1 (2001),Drama\n2,Film 2 (2001),Drama\n")
    (tmp_path / "films" / "b.csv").write_text("genres,movieId,title\nDrama,3,Film 3 (2001)\nDrama,x,Film 4 (2001)\n")
    provider = ResponseTable(spark.read.parquet(f"{tmp_path}/lookup_responses.parquet"))
    call = lambda: sorted(r["movie_id"] for r in load_from_files(
        spark, f"{tmp_path}/films", f"{tmp_path}/user_ratings.parquet", f"{tmp_path}/log", f"{tmp_path}/house", provider, budget=2).collect())
    assert [call(), call(), call()] == [[1, 2], [1, 2, 3], [1, 2, 3]]
    refused = rejected_lines(spark, f"{tmp_path}/house").collect()  # once for each call
    assert [tuple(r)[:3] for r in refused] == [("catalogue", "bad_id", "Drama,x,Film 4 (2001)")] * 3 and refused[0]["file"].endswith("films/b.csv")
    assert len(list((tmp_path / "house").glob("load-*"))) == 2
    assert LookupLog(spark, f"{tmp_path}/log").read().count() == 3


def test_no_load_without_a_provider_key(spark, tmp_path):
    with pytest.raises(ValueError):
        load_from_files(spark, "films", "ratings", f"{tmp_path}/log", f"{tmp_path}/house")
    assert not list(tmp_path.iterdir())


def test_files_with_columns_in_another_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("userId,movieId,rating,timestamp\n1,10,4.0,100\n")
    (tmp_path / "b.csv").write_text("movieId,userId,timestamp,rating\n20,2,200,3.5\nno,2,200,3.5\n")
    read = csv.read_ratings_csv(spark, str(tmp_path))
    assert sorted(map(tuple, read.rows.collect())) == [(1, 10, 4.0, 100), (2, 20, 3.5, 200)]
    assert [r["raw_text"] for r in read.quarantine.collect()] == ["no,2,200,3.5"]


def test_half_written_run_is_not_read_and_is_written_again(spark, tmp_path):
    log = LookupLog(spark, str(tmp_path))
    row = spark.createDataFrame([(1, "success", 0), (2, "failed", 1)], "movieId long, status string, src_order long")
    row.limit(1).write.parquet(f"{tmp_path}/runs/data/batch_id=1/attempt=stopped")
    assert log.read().count() == 0 and not log.has_run(1)
    log.append(row, 1)
    log.append(row, 1)
    assert sorted(r["movieId"] for r in log.read().collect()) == [1, 2]


def test_merging_a_run_twice_adds_nothing(spark, tmp_path):
    write_tables(spark, tmp_path)
    catalogue = spark.read.parquet(f"{tmp_path}/movie_catalog.parquet")
    cache = spark.createDataFrame([(1, "success", 1, 0), (2, "success", 2, 1)], "movieId long, status string, run_id long, src_order long")
    cache = csv.conform(cache, schemas.CACHE)
    warehouse = Warehouse(spark, f"{tmp_path}/house", tables={"movies": schemas.MOVIES})
    warehouse.ensure_tables()
    for run in (1, 2, 2, 1):
        warehouse_jobs.merge_run_into_movies(warehouse, catalogue, cache, run)
    assert sorted(r["movie_id"] for r in warehouse.table("movies").collect()) == [1, 2]


def test_failed_write_leaves_the_old_table(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), tables={"genres": schemas.WAREHOUSE_TABLES["genres"]})
    warehouse.ensure_tables()
    row = spark.createDataFrame([(1, "Drama")], "genre_id long, genre_name string")
    warehouse.replace("genres", row)
    with pytest.raises(Exception, match="made up"):
        warehouse.replace("genres", row.withColumn("genre_name", F.raise_error(F.lit("made up")).cast("string")))
    assert [r["genre_name"] for r in warehouse.table("genres").collect()] == ["Drama"]


def test_numbers_run_from_one_without_gaps_also_over_repeated_rows(spark):
    rows = spark.range(0, 1000, numPartitions=5).selectExpr("IF(id < 900, 7, id) AS k")
    got = consecutive_ids(rows, [F.col("k").asc()], "n").orderBy("n").collect()
    assert [r["n"] for r in got] == list(range(1, 1001))
    assert [r["k"] for r in got] == [7] * 900 + list(range(900, 1000))
    events = spark.createDataFrame([(1, 1, None, 5), (1, 1, 2.0, 5), (1, 1, 2.0, None)], "user_id long, movie_id long, rating double, timestamp long")
    numbered = assign_rating_ids(events)
    assert "InPandas" not in numbered._jdf.queryExecution().toString()
    assert sorted(map(tuple, numbered.collect()), key=lambda r: r[0]) == [(1, 1, 1, 2.0, None), (2, 1, 1, None, 5), (3, 1, 1, 2.0, 5)]


def test_star_counts_add_up(spark):
    values = [0.5, 5.0, 5.0, None, 0.0, 3.7, float("nan")]
    row = film_rating_distribution(spark.createDataFrame([(1, 1, v, 1) for v in values], schemas.RATINGS)).first()
    assert (row["stars_0_5"], row["stars_5_0"], row["stars_3_5"], row["null_ratings"], row["off_scale"]) == (1, 2, 0, 1, 3)
    assert sum(row[1:]) == len(values)
