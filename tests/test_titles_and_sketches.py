"""Title parsing on hand-made odd titles, the distinct-rater sketch against exact counts, and log compaction laws."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelhouse.functions import titles as t
from reelhouse.operators import enrichment as e
from reelhouse.operators import films
from reelhouse.operators.ratings import approx_distinct_raters
from reelhouse.plans.enrichment import ResponseTable, run_enrichment
from reelhouse.sources.lookup_log import LookupLog
from reelhouse.sources.tables import Inputs
from tests.helpers import data_dir

# Made-up titles covering the edge cases of year extraction and key building:
# (title, release_year, title_cleaned, lookup_title)
TITLES = [
    ("A (1995)", 1995, "A", "A"),
    ("K (1995) x (1995)", 1995, "K x", "K (1995) x"),
    ("D (1984) (2001)", 2001, "D (1984)", "D (1984)"),
    ("G (1995)\n", 1995, "G\n", "G"),
    ("E(1999)", 1999, "E(1999)", "E"),
    ("B (1995) ", None, "B (1995) ", None),
    ("\tLead Tab (2010)", 2010, "\tLead Tab", "Lead Tab"),
    ("Range (1999-2001)", None, "Range (1999-2001)", None),
    ("Carriage (2003)\r", None, "Carriage (2003)\r", None),
    ("Zero (0000)", 0, "Zero (0000)", "Zero"),
    ("No year", None, "No year", None),
    ("Wide　(2004)", 2004, "Wide　(2004)", "Wide"),
    ("Arabic digits (١٩٩٥)", None, "Arabic digits (١٩٩٥)", None),
    (None, None, None, None),
]


@pytest.fixture(scope="module")
def titles(spark):
    return spark.createDataFrame([(i, row[0]) for i, row in enumerate(TITLES)], "i long, title string")


def test_title_functions_on_odd_titles(titles):
    rows = titles.select(
        "i", t.release_year("title").alias("y"), t.title_cleaned("title").alias("c"),
        F.when(t.release_year("title").isNotNull(), t.lookup_title("title")).alias("k"),
    ).orderBy("i").collect()
    for row, (title, year, cleaned, key) in zip(rows, TITLES):
        assert (row["y"], row["c"], row["k"]) == (year, cleaned, key), title


def test_approximate_raters_within_five_percent(spark):
    ratings = Inputs(spark, data_dir("sf0.01")).ratings()
    exact = {r["movieId"]: r["n"] for r in ratings.groupBy("movieId").agg(F.count_distinct("userId").alias("n")).collect()}
    approx = {r["movieId"]: r["raters"] for r in approx_distinct_raters(ratings).collect()}
    assert set(approx) == set(exact)
    for film, n in exact.items():
        assert abs(approx[film] - n) <= 0.05 * n, film
        if n == 1:
            assert approx[film] == 1


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_compaction_keeps_backlog_and_first_successes(spark, folder):
    src = Inputs(spark, data_dir(folder))
    cache, catalogue = src.cache(), src.catalogue()
    compacted = films.compact_cache(cache)

    def bag(df):
        return Counter(tuple(r) for r in df.collect())

    assert bag(e.pending_lookups(catalogue, compacted)) == bag(e.pending_lookups(catalogue, cache))
    assert bag(films.first_success_per_film(compacted)) == bag(films.first_success_per_film(cache))
    assert bag(films.compact_cache(compacted)) == bag(compacted)


def test_log_compaction_switches_only_when_complete(spark):
    src = Inputs(spark, data_dir("odd"))
    log = LookupLog(spark, tempfile.mkdtemp(prefix="compact-") + "/log", seed=src.path("lookup_cache"))
    before = log.read()
    pending_before = e.pending_lookups(src.catalogue(), before).count()

    def failing(rows):
        raise RuntimeError("made-up failure while compacting")

    with pytest.raises(RuntimeError):
        log.compact(failing)
    assert log.read().count() == before.count()
    log.compact(films.compact_cache)
    assert log.read().count() == log.read().select("movieId").distinct().count()
    assert e.pending_lookups(src.catalogue(), log.read()).count() == pending_before
    # Runs appended after a compaction stay visible.
    run = run_enrichment(src.catalogue(), log, ResponseTable(src.responses()), 3)
    assert log.read().filter(F.col("run_id") == run.run_id).count() == run.attempted
