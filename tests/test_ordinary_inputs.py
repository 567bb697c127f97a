"""Jobs on clean or slightly unusual inputs, with results worked out by hand."""

from __future__ import annotations

from reelhouse import schemas
from reelhouse.functions.responses import is_json_object
from reelhouse.plans import enrichment, ratings
from reelhouse.streaming.ratings import _day_users


def test_an_object_followed_by_text_is_no_json_object(spark):
    bodies = ['{"a":"1"}', ' {"a":"1"} ', '{"a":"1"} <html>', '{"a":"1"}, {"b":"2"}', '[{"a":"1"}]', "7", "", None]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    assert {r["i"] for r in rows.where(is_json_object("body")).collect()} == {0, 1}


def test_days_start_at_utc_midnight_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        events = spark.createDataFrame([(1, 1, 4.0, 86_400 * 3 + 5)], schemas.RATINGS)
        day = _day_users(events).selectExpr("unix_timestamp(day_start) AS s").first()["s"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert day == 86_400 * 3


def test_nothing_is_asked_without_an_api_key(spark, tmp_path):
    assert enrichment.live_metadata_fetch(spark, str(tmp_path)).collect() == []
