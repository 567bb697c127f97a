"""Erased raters leave every stored copy and stay out of later loads, on tables made up for the tests."""

from __future__ import annotations

import pytest

from reelhouse.plans.daily_load import load_from_files, rejected_lines
from reelhouse.plans.enrichment import ResponseTable
from reelhouse.sources import storage
from reelhouse.sources.erasure import erase_raters
from reelhouse.sources.warehouse import Warehouse
from tests.test_repeated_loads import write_tables


@pytest.fixture
def house(spark, tmp_path):
    """A warehouse and its next load: raters 1, 2 and 3 with a refused line of each, loaded twice."""
    write_tables(spark, tmp_path, films=2)
    lines = [f"{user},{film},4.0,100" for user in (1, 2, 3) for film in ("1", "2", "9", "no")] + ["x,1,4.0,100", "1,1,,"]
    (tmp_path / "ratings.csv").write_text("\n".join(["userId,movieId,rating,timestamp", *lines, ""]))
    provider = ResponseTable(spark.read.parquet(f"{tmp_path}/lookup_responses.parquet"))
    load = lambda: load_from_files(spark, f"{tmp_path}/movie_catalog.parquet", f"{tmp_path}/ratings.csv", f"{tmp_path}/log",
                                   f"{tmp_path}/house", provider)
    load()
    load()
    return Warehouse(spark, f"{tmp_path}/house"), load


def users(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "userId long")


def stored_users(spark, warehouse):
    """Who is named by any file under the warehouse, the list of erased raters left out."""
    found = set()
    for folder in storage.folders(spark, warehouse.root, "load", "refused", "parsed"):
        table = folder if "refused-" in folder else f"{folder}/ratings"
        rows = spark.read.parquet(table)
        found |= {r[0] for r in rows.select("userId" if "userId" in rows.columns else "user_id").distinct().collect()}
    return found - {None}


def test_nothing_of_an_erased_rater_is_left(spark, house):
    warehouse, load = house
    films = warehouse.table("movies").count()
    assert stored_users(spark, warehouse) == {1, 2, 3}
    assert erase_raters(warehouse, users(spark, 1, 1, 77, None)) == []
    assert stored_users(spark, warehouse) == {2, 3}
    assert len(warehouse.kept_loads()) == 2 and all(warehouse.table("ratings", n).count() == 6 for n in warehouse.kept_loads())
    assert sorted(r["line"][:2] for r in rejected_lines(spark, warehouse.root).collect()) == ["2,", "2,", "3,", "3,", "x,", "x,"]

    load()
    again = Warehouse(spark, warehouse.root)
    assert stored_users(spark, again) == {2, 3}
    assert again.table("ratings").count() == 6 and again.table("movies").count() == films == 2


def test_a_repeated_request_writes_nothing_and_another_adds_to_it(spark, house):
    warehouse, load = house
    erase_raters(warehouse, users(spark, 1))
    journal = len(warehouse.journal)
    erase_raters(warehouse, users(spark, 1, 50))
    assert len(warehouse.journal) == journal
    erase_raters(warehouse, users(spark, 2))
    load()
    assert stored_users(spark, Warehouse(spark, warehouse.root)) == {3}


def test_copies_of_another_process_are_named_not_removed(spark, house, monkeypatch):
    warehouse, _ = house
    monkeypatch.setattr(storage, "_made", set())
    left = erase_raters(warehouse, users(spark, 1))
    assert len(left) == 4 and stored_users(spark, warehouse) == {1, 2, 3}  # two loads and two folders of refused lines
    assert {r["user_id"] for r in warehouse.table("ratings").collect()} == {2, 3}


def test_an_erasure_leaves_a_stopped_load_open(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.record(1, "started", run_id=5, budget=10)
    erase_raters(warehouse, users(spark, 1))
    assert warehouse.open_load()["run_id"] == 5
