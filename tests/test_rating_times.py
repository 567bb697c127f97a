"""Jobs over the times of ratings, streams without repeats and the catalogue's history."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from reelhouse import schemas
from reelhouse.sources.catalogue_history import CatalogueHistory
from reelhouse.streaming import ratings as streams
from tests.helpers import data_dir


def table(spark, rows):
    return spark.createDataFrame(rows, schemas.RATINGS)


def test_repeated_events_are_stored_once_over_restarts(spark, tmp_path):
    first = [(1, 1, 4.0, 10), (1, 1, 4.0, 10), (2, 1, None, None), (2, 1, None, None), (1, 1, 4.0, 11)]
    later = [(1, 1, 4.0, 10), (2, 1, None, None), (3, 1, 5.0, 1)]  # the last one comes late for the first time
    for rows in (first, later, []):
        if rows:
            table(spark, rows).repartition(2).write.mode("append").parquet(f"{tmp_path}/in")
        events = streams.rating_events(spark, f"{tmp_path}/in", files_per_batch=1)
        found = streams.ingest_distinct_ratings(events, f"{tmp_path}/table", f"{tmp_path}/checkpoint")
    assert Counter(map(tuple, found.collect())) == Counter(set(first + later))


def test_catalogue_can_be_read_back_at_any_delivery(spark, tmp_path):
    a, b, c = (1, "A", "Drama"), (2, None, None), (1, "A", None)
    deliveries = [[a, b, b], [b, c], [a, c], [a, c], []]
    schema = "movieId long, title string, genres string"
    for number, lines in enumerate(deliveries, 1):
        CatalogueHistory(spark, str(tmp_path)).take_in(spark.createDataFrame(lines, schema), number)
    history = CatalogueHistory(spark, str(tmp_path))
    history.take_in(spark.createDataFrame([], schema), 5)  # repeated after a stop
    assert {tuple(x) for x in history.lines().collect()} == {(*a, 1, 2), (*a, 3, 5), (*b, 1, 3), (*c, 2, 5)}
    for number, lines in enumerate(deliveries, 1):
        assert sorted(map(str, map(tuple, history.at(number).collect()))) == sorted(map(str, set(lines)))
