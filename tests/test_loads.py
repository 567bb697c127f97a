"""Loads: full refresh, idempotent reload and recovery of a stopped load, checked against one clean load."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from reelhouse.plans import enrichment, warehouse_jobs
from reelhouse.plans.common import inputs
from reelhouse.plans.loader import full_refresh
from reelhouse.sources import storage
from reelhouse.sources.warehouse import LOAD_ORDER, Warehouse
from tests.helpers import data_dir


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def clean_load(spark, path, budget):
    src = inputs(spark, path)
    log, warehouse = warehouse_jobs.new_load(spark, src, "clean")
    full_refresh(src.catalogue(), src.ratings(), log, enrichment.ResponseTable(src.responses()), warehouse, budget)
    return log, warehouse


@pytest.mark.parametrize("stop_after", [0, 1, 2, 3])
def test_stopped_load_is_finished_by_rerun(spark, stop_after):
    path = data_dir("odd")
    src = inputs(spark, path)
    _, want = clean_load(spark, path, 50)
    log, warehouse = warehouse_jobs.new_load(spark, src, "stopped")
    provider = enrichment.ResponseTable(src.responses())
    with pytest.raises(warehouse_jobs.LoadStopped):
        full_refresh(src.catalogue(), src.ratings(), log, provider, warehouse, 50,
                     on_progress=warehouse_jobs.stop_after(stop_after))
    full_refresh(src.catalogue(), src.ratings(), log, provider, warehouse, 50)
    for name in LOAD_ORDER:
        assert bag(warehouse.table(name)) == bag(want.table(name)), name
    new_rows = log.read().join(src.cache().select("run_id").distinct(), "run_id", "left_anti")
    assert new_rows.count() == new_rows.select("src_order").distinct().count()


def test_reload_is_idempotent(spark):
    counts = {r["table_name"]: r["row_count"] for r in warehouse_jobs.replace_tables_idempotent(spark, data_dir("odd")).collect()}
    _, once = clean_load(spark, data_dir("odd"), 0)
    assert counts == {name: once.table(name).count() for name in LOAD_ORDER}


def test_recovery_job_row_counts(spark):
    got = {r["table_name"]: r["row_count"] for r in warehouse_jobs.interrupted_load_recovery(spark, data_dir("sf0.001")).collect()}
    _, want = clean_load(spark, data_dir("sf0.001"), 1000)
    assert got == {name: want.table(name).count() for name in LOAD_ORDER}


def test_sql_over_stored_tables(spark):
    _, warehouse = clean_load(spark, data_dir("sf0.001"), 0)
    counted = warehouse.query("SELECT count(*) AS n FROM movies WHERE movie_id IN (SELECT movie_id FROM movie_genres)")
    bridged = warehouse.table("movie_genres").select("movie_id").distinct()
    assert counted.first()["n"] == warehouse.table("movies").join(bridged, "movie_id", "left_semi").count()


def test_old_loads_are_freed_and_kept_ones_can_return(spark, monkeypatch):
    src = inputs(spark, data_dir("odd"))
    log, warehouse = warehouse_jobs.new_load(spark, src, "kept")
    load = lambda house: full_refresh(src.catalogue(), src.ratings(), log, enrichment.ResponseTable(src.responses()), house, 20)
    films = [bag(load(warehouse)) for _ in range(4)]
    folders = {n: r["folder"] for n, r in warehouse.kept_loads().items()}
    assert warehouse.free_loads(2) == [] and sorted(warehouse.kept_loads()) == [3, 4]
    assert [os.path.exists(f.removeprefix("file:")) for f in folders.values()] == [False, False, True, True]
    later = Warehouse(spark, warehouse.root)  # as another session sees it
    later.ensure_tables()
    assert bag(later.table("movies", 3)) == films[2] and bag(later.table("movies")) == films[3]
    later.restore(3)
    assert bag(later.table("movies")) == films[2]
    load(later)
    monkeypatch.setattr(storage, "_made", set())  # the folders of another process are only named
    assert later.free_loads(1) == [folders[3], folders[4]] and bag(later.table("movies", 4)) == films[3]


def test_every_kept_load_is_counted(spark):
    found = {(r["load_no"], r["table_name"]): r["row_count"] for r in warehouse_jobs.warehouse_version_retention(spark, data_dir("sf0.001"), 10, 3).collect()}
    assert set(found) == {(n, t) for n in (2, 3) for t in LOAD_ORDER} and found[2, "movies"] < found[3, "movies"]
