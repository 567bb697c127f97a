"""Enrichment runs: resumable, budgeted, answered by a recorded table or by a fetcher called in tasks."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.operators import enrichment as e
from reelhouse.plans import enrichment
from reelhouse.sources.commit_log import CommitLog
from reelhouse.sources.lookup_log import LookupLog
from reelhouse.sources.tables import Inputs
from reelhouse.streaming import enrichment as se
from tests.helpers import data_dir


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def new_log(spark, src):
    return LookupLog(spark, tempfile.mkdtemp(prefix="log-") + "/log", seed=src.path("lookup_cache"))


def test_two_runs_equal_one_run_with_twice_the_budget(spark):
    src = Inputs(spark, data_dir("odd"))
    provider = enrichment.ResponseTable(src.responses())
    two = new_log(spark, src)
    a = enrichment.run_enrichment(src.catalogue(), two, provider, 7)
    b = enrichment.run_enrichment(src.catalogue(), two, provider, 7)
    one = new_log(spark, src)
    c = enrichment.run_enrichment(src.catalogue(), one, provider, 14)
    cols = [f.name for f in schemas.LOOKUP_ROW.fields]
    assert a.attempted + b.attempted == c.attempted
    assert bag(a.rows.select(*cols).unionByName(b.rows.select(*cols))) == bag(c.rows.select(*cols))


def test_drain_leaves_nothing_pending(spark):
    src = Inputs(spark, data_dir("odd"))
    log = new_log(spark, src)
    made = enrichment.drain_backlog(src.catalogue(), log, enrichment.ResponseTable(src.responses()), 5)
    assert made
    assert e.pending_lookups(src.catalogue(), log.read()).count() == 0
    again = enrichment.run_enrichment(src.catalogue(), log, enrichment.ResponseTable(src.responses()), 5)
    assert again.attempted == 0


def test_runs_of_a_drain_do_not_look_through_earlier_runs(spark, monkeypatch):
    looks, markers = [], CommitLog._markers
    monkeypatch.setattr(CommitLog, "_markers", lambda log: looks.append(1) or markers(log))
    monkeypatch.setattr(enrichment, "LEAST_BLOCK", 2)
    films = [1, 2, 1, 3, 1, 2, 4, 5, 5, 6, 3, 7]  # made up: some films stand on several lines
    lines = spark.createDataFrame([(film, f"Film {film} (2000)", None, n) for n, film in enumerate(films)], schemas.CATALOGUE)
    log = LookupLog(spark, tempfile.mkdtemp(prefix="log-") + "/log")
    provider = enrichment.ResponseTable(spark.createDataFrame([("Film 3", 2000, 200, '{"Response": "True"}')], schemas.RESPONSES))
    made = enrichment.drain_backlog(lines, log, provider, 3)
    assert made == [1, 2, 3] and len(looks) <= 2
    found = sorted((r["run_id"], r["src_order"], r["movieId"], r["status"]) for r in log.read().collect())
    assert [f[:3] for f in found] == [(1, 0, 1), (1, 1, 2), (1, 2, 1), (2, 3, 3), (2, 4, 4), (2, 5, 5), (3, 6, 6), (3, 7, 7)]
    assert [f[2] for f in found if f[3] == "success"] == [3]


def test_live_provider_turns_answers_into_log_rows(spark):
    src = Inputs(spark, data_dir("odd"))
    # A made-up provider: answers one film, errors on another, times out on the rest.
    answers = {}
    batch = e.with_lookup_key(e.budget_batch(e.pending_lookups(src.catalogue(), src.cache()), 4)).collect()
    first, second = batch[0], batch[1]
    answers[(first["lookup_title"], first["lookup_year"])] = (200, json.dumps({
        "Title": first["lookup_title"], "Year": str(first["lookup_year"]), "Director": "Made Up",
        "Plot": "N/A", "Metascore": "71", "imdbRating": "7.5", "imdbID": "tt0000001",
        "BoxOffice": "$1,000", "Runtime": "97 min", "Poster": "N/A", "Response": "True",
    }))
    answers[(second["lookup_title"], second["lookup_year"])] = (500, None)

    def fetch(title, year):
        if (title, year) not in answers:
            raise TimeoutError("made-up timeout")
        return answers[(title, year)]

    log = new_log(spark, src)
    run = enrichment.run_enrichment(src.catalogue(), log, enrichment.LiveProvider(fetch, partitions=2), 4)
    rows = {r["movieId"]: r for r in run.rows.collect()}
    assert len(rows) == len({r["movieId"] for r in batch})
    assert rows[first["movieId"]]["status"] == "success"
    assert rows[first["movieId"]]["director"] == "Made Up"
    assert rows[first["movieId"]]["metascore"] == 71
    assert rows[second["movieId"]]["status"] == "failed"
    assert all(rows[r["movieId"]]["status"] == "failed" for r in batch[2:])


def test_streaming_enrichment_equals_batch_runs(spark):
    src = Inputs(spark, data_dir("odd"))
    work = tempfile.mkdtemp(prefix="stream-enrich-")
    src.catalogue().orderBy("src_order").repartition(3).write.parquet(f"{work}/lines")
    log = new_log(spark, src)
    lines = se.catalogue_lines(spark, f"{work}/lines", files_per_batch=1)
    query = se.start_catalogue_enrichment(
        lines, log, enrichment.ResponseTable(src.responses()), f"{work}/staged", f"{work}/cp", 10_000
    )
    query.awaitTermination()
    # With a budget larger than the backlog nothing is left pending and every pending film was asked.
    # A film id repeated on lines of different micro-batches is asked only with its first batch.
    assert e.pending_lookups(src.catalogue(), log.read()).count() == 0
    new = log.read().join(src.cache().select("run_id").distinct(), "run_id", "left_anti")
    pending = e.pending_lookups(src.catalogue(), src.cache())
    assert bag(new.select("movieId").distinct()) == bag(pending.select("movieId").distinct())
    assert new.select("src_order").distinct().count() == new.count()
    assert os.path.isdir(f"{work}/cp")
    assert new.filter(F.col("status").isNull()).count() == 0


def test_runs_with_recorded_answers_enter_the_log_together(spark, monkeypatch):
    writes, commit = [], CommitLog._commit
    monkeypatch.setattr(CommitLog, "_commit", lambda log, *a: writes.append(a[:2]) or commit(log, *a))
    monkeypatch.setattr(enrichment, "RECORDED_TOGETHER", 8)
    monkeypatch.setattr(enrichment, "LEAST_BLOCK", 2)
    films = [1, 2, 1, 3, 1, 2, 4, 5, 5, 6, 3, 7, 8, 9, 9, 10]  # made up: some films stand on several lines
    lines = spark.createDataFrame([(film, f"Film {film} (2000)", None, n) for n, film in enumerate(films)], schemas.CATALOGUE)
    log = LookupLog(spark, tempfile.mkdtemp(prefix="log-") + "/log")
    provider = enrichment.ResponseTable(spark.createDataFrame([], schemas.RESPONSES))
    assert enrichment.drain_backlog(lines, log, provider, 2) == [1, 2, 3, 4, 5, 6]
    assert writes == [(1, 4), (5, 6)]
    found = sorted((r["run_id"], r["src_order"], r["movieId"]) for r in log.read().collect())
    asked = [1, 2, 3, 4, 5, 5, 6, 7, 8, 9, 10]
    assert found == [(1 + n // 2, n, film) for n, film in enumerate(asked)]


def test_films_that_failed_are_asked_again_in_few_appends(spark, monkeypatch):
    writes, commit = [], CommitLog._commit
    monkeypatch.setattr(CommitLog, "_commit", lambda log, *a: writes.append(a[:2]) or commit(log, *a))
    # Made-up films, all of which have failed once.
    lines = spark.createDataFrame([(film, f"Film {film} (2000)", None, film) for film in range(5)], schemas.CATALOGUE)
    log = LookupLog(spark, tempfile.mkdtemp(prefix="log-") + "/log", seed=lines.selectExpr("*", "'failed' AS status", "7L AS run_id"))
    provider = enrichment.ResponseTable(spark.createDataFrame([], schemas.RESPONSES))
    assert enrichment.retry_failed(lines, log, provider, 2) == [8, 9, 10]
    assert writes == [(8, 10)]
    assert [r["movieId"] for r in log.runs_since(8).orderBy("src_order").collect()] == [0, 1, 2, 3, 4]
