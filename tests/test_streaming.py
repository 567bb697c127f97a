"""Streaming jobs: the final tables equal their batch counterparts, also across a stop and restart."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest

from reelhouse.plans import ratings as batch_ratings
from reelhouse.plans import reports, streams
from reelhouse.sources.tables import Inputs
from reelhouse.streaming import ratings as sr
from tests.helpers import assert_matches_sql, data_dir


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def split_events(spark):
    """The odd-rows ratings split into eight files, and a folder to stream them from in two arrivals."""
    root = tempfile.mkdtemp(prefix="stream-")
    Inputs(spark, data_dir("odd")).ratings().repartition(8).write.parquet(f"{root}/all")
    names = sorted(n for n in os.listdir(f"{root}/all") if n.endswith(".parquet"))
    return root, names


def _arrive(root, names, folder):
    os.makedirs(folder, exist_ok=True)
    for n in names:
        os.link(f"{root}/all/{n}", f"{folder}/{n}")


def _run_twice(spark, split_events, start, table_of):
    """Stream the first files, stop, let the rest arrive, restart from the same checkpoint."""
    root, names = split_events
    work = tempfile.mkdtemp(prefix="stream-run-")
    incoming, table, checkpoint = f"{work}/in", f"{work}/table", f"{work}/cp"
    _arrive(root, names[:3], incoming)
    events = sr.rating_events(spark, incoming, files_per_batch=1)
    start(events, table, checkpoint).awaitTermination()
    _arrive(root, names[3:], incoming)
    events = sr.rating_events(spark, incoming, files_per_batch=2)
    start(events, table, checkpoint).awaitTermination()
    return table_of(table)


def test_ingest_survives_restart(spark, split_events):
    got = _run_twice(spark, split_events, sr.start_ratings_ingest, lambda t: spark.read.parquet(t))
    want = batch_ratings.conform_ratings(spark, data_dir("odd"))
    assert bag(got.select(*want.columns)) == bag(want)


def test_film_totals_survive_restart(spark, split_events):
    got = _run_twice(spark, split_events, sr.start_film_totals, lambda t: sr.film_totals_table(spark, t))
    want = batch_ratings.film_rating_summary(spark, data_dir("odd")).drop("users")
    assert bag(got) == bag(want)


def test_daily_counts_survive_restart(spark, split_events):
    got = _run_twice(spark, split_events, sr.start_daily_counts, lambda t: sr.daily_counts_table(spark, t))
    sql = """
        SELECT make_timestamp(CAST(floor(timestamp / 86400) * 86400 AS BIGINT) * 1000000) AS day_start,
               count(*) AS events, count(rating) AS rated, count(DISTINCT userId) AS users
        FROM user_ratings WHERE timestamp IS NOT NULL GROUP BY 1
    """
    assert_matches_sql(got, data_dir("odd"), sql)


def test_genre_stats_survive_restart(spark, split_events):
    catalogue = Inputs(spark, data_dir("odd")).catalogue()
    got = _run_twice(
        spark, split_events,
        lambda ev, t, cp: sr.start_genre_stats(ev, catalogue, t, cp),
        lambda t: sr.genre_stats_table(spark, t, min_ratings=1),
    )
    want = reports.genre_rating_stats(spark, data_dir("odd"), min_ratings=1)
    assert bag(got) == bag(want)


@pytest.mark.parametrize("job,batch", [
    (streams.streaming_film_rating_totals, None),
    (streams.streaming_genre_rating_stats, reports.genre_rating_stats),
])
def test_whole_input_stream_equals_batch(spark, job, batch):
    got = job(spark, data_dir("sf0.001"))
    if batch is None:
        want = batch_ratings.film_rating_summary(spark, data_dir("sf0.001")).drop("users")
    else:
        want = batch(spark, data_dir("sf0.001"))
    assert bag(got) == bag(want)
