"""Physical plans of the reports: columns pruned and filters pushed to the scans, ratings
reduced per film before any shuffle, and top-k limits applied before the final ranking."""

from __future__ import annotations

import contextlib
import io
import re

from reelhouse.plans import ratings, reports
from tests.helpers import data_dir


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def scans(text: str) -> list[str]:
    return re.findall(r"\(\d+\) Scan parquet.*?ReadSchema: [^\n]*", text, flags=re.S)


def test_movie_stats_prune_columns_and_push_the_success_filter(spark):
    text = plan_text(reports.movie_rating_stats(spark, data_dir("sf0.001")))
    ratings_scan = next(s for s in scans(text) if "user_ratings" in s)
    assert "ReadSchema: struct<movieId:bigint,rating:double>" in ratings_scan
    cache_scan = next(s for s in scans(text) if "lookup_cache" in s)
    assert "EqualTo(status,success)" in cache_scan
    assert "plot" not in cache_scan.split("ReadSchema:")[1]


def test_ratings_are_reduced_per_film_before_the_shuffle(spark):
    text = plan_text(reports.genre_rating_stats(spark, data_dir("sf0.001")))
    assert "partial_count(rating" in text and "partial_sum(rating" in text
    # No raw rating row is shuffled: every exchange over the ratings follows a partial aggregate.
    exchanged = re.findall(r"\(\d+\) Exchange\s*\nInput \[\d+\]: \[([^\]]*)\]", text)
    assert any(re.fullmatch(r"movie_id#\d+L, count#\d+L, sum#\d+", cols) for cols in exchanged)
    assert not any("rating#" in cols or "user_id#" in cols for cols in exchanged)


def test_top_k_per_genre_limits_before_the_shuffle(spark):
    text = plan_text(reports.top_movies_per_genre(spark, data_dir("sf0.001")))
    assert text.count("WindowGroupLimit") >= 2


def test_rating_histogram_reads_two_columns(spark):
    text = plan_text(ratings.rating_value_histogram(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<userId:bigint,rating:double>" in text
