"""Steps that must not hold or shuffle more than they need when tables are large."""

from __future__ import annotations

from contextlib import contextmanager

import pytest

from reelhouse.llm.repeated_bytes import remove_repeated_bytes
from reelhouse.operators import coordinated
from reelhouse.operators import ratings as r
from reelhouse.operators import reports as rp
from reelhouse.sources import csv
from reelhouse.sources.commit_log import CommitLog


@pytest.fixture
def planned(spark):
    """The physical plan of a query as for tables that are too large to broadcast."""

    @contextmanager
    def settings():
        conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
        before = {k: spark.conf.get(k) for k in conf}
        for k, v in conf.items():
            spark.conf.set(k, v)
        try:
            yield
        finally:
            for k, v in before.items():
                spark.conf.set(k, v)

    def plan(build):
        with settings():
            return build()._jdf.queryExecution().executedPlan().toString()

    return plan


def test_texts_are_shuffled_once_to_find_repeated_bytes(spark, planned):
    docs = spark.createDataFrame([(1, "a" * 150), (2, "b" * 150)], "doc_id long, text string")
    assert "ReusedExchange [doc_id" in planned(lambda: remove_repeated_bytes(docs))


def test_ratings_are_checked_without_a_shuffle_if_few_films_are_unknown(spark, monkeypatch):
    monkeypatch.setattr(r, "FEW_FILMS", 2)
    monkeypatch.setattr(r, "join_hot", None)
    films = spark.range(10).withColumnRenamed("id", "movieId")
    events = spark.createDataFrame([(1, 3, 4.0, 5), (1, 30, 4.0, 5), (2, 30, None, 5)], "userId long, movieId long, rating double, timestamp long")
    found = {(e["movieId"], e["rating"]): e["reason"] for e in r.validate_ratings(events, films).collect()}
    assert found == {(3, 4.0): None, (30, 4.0): "unknown_movie", (30, None): "null_rating"}


def test_ratings_are_not_sorted_to_meet_their_genres(spark, planned):
    bridge = spark.createDataFrame([(1, 1), (1, 2), (1, 2)], "movie_id long, genre_id int")
    genres = spark.createDataFrame([(1, "Drama"), (2, "War")], "genre_id int, genre_name string")
    events = spark.createDataFrame([(1, 7, 4.0, 5), (2, 7, 4.0, 5)], "movie_id long, user_id long, rating double, timestamp long")
    assert "ShuffledHashJoin [movie_id" in planned(lambda: rp.join_genre_ratings(bridge, genres, events))
    assert sorted(e["genre_name"] for e in rp.join_genre_ratings(bridge, genres, events).collect()) == ["Drama", "War", "War"]


def test_ratings_are_counted_before_stored_films_are_left_out(spark, planned):
    events = spark.createDataFrame([(1,), (1,), (2,), (2,)], "movieId long")
    years = spark.createDataFrame([(1, 2000), (2, 2000)], "movieId long, release_year int")
    stored = spark.createDataFrame([(1,)], "movie_id long")
    state = spark.createDataFrame([(2, False)], "movieId long, has_success boolean")
    missing = lambda: rp.unenriched_rated_films(events, years, stored, state)
    assert "LeftAnti" not in planned(missing)
    assert [tuple(e) for e in missing().collect()] == [(2, 2, "failed")]


def test_raters_do_not_meet_by_much_rated_films(spark, monkeypatch):
    """Sixty raters see one film together, and two of them also the same two rarely rated ones."""
    met = []
    shared = coordinated._shared_films
    monkeypatch.setattr(coordinated, "_shared_films", lambda events, window: met.append(events) or shared(events, window))
    own = [(u, 100 * u + i, 10_000 * u + i) for u in range(60) for i in range(2 if u > 1 else 0)]
    rows = [(u, 1, 5) for u in range(60)] + [(u, f, 50 * f) for u in (0, 1) for f in (2, 3)] + own
    groups = coordinated.coordinated_rating_groups(spark.createDataFrame(rows, "userId long, movieId long, timestamp long"), min_films=1)
    assert sorted(tuple(g) for g in groups.collect()) == [(0, 0, 2), (1, 0, 2)]
    assert met[0].where("movieId = 1").isEmpty()


def test_lines_are_stored_as_read_without_a_sort(spark, tmp_path):
    (tmp_path / "in").mkdir()
    # Made up for this test; two lines are broken on purpose.
    (tmp_path / "in" / "a.csv").write_text("userId,movieId,rating,timestamp\n1,2,3.0,4\nx,2,3.0,4\n1,3,4.0,5\n1,2,five,4\n")
    read = csv.store_checked(csv.read_ratings_csv(spark, str(tmp_path / "in")), str(tmp_path / "out"))
    assert len(list(tmp_path.glob("out/**/*.parquet"))) == 1
    assert sorted(e["movieId"] for e in read.rows.collect()) == [2, 3]
    assert sorted(e["reason"] for e in read.quarantine.collect()) == ["bad_id", "bad_value"]


def test_batches_stored_together_are_one_file_each(spark, tmp_path):
    rows = spark.range(0, 40, 1, 4).selectExpr("id % 5 + 1 AS batch_id", "id")
    log = CommitLog(spark, str(tmp_path))
    log.add_several(rows)
    assert len(list(tmp_path.glob("data/*/*/*.parquet"))) == 5
    assert log.read(rows.select("id").schema).count() == 40
