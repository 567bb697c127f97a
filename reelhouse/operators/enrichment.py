"""Enrichment steps: pending lines, the budgeted batch, provider answers and outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions import responses as r
from reelhouse.functions import titles as t


def pending_lookups(catalogue: DataFrame, cache: DataFrame) -> DataFrame:
    """Catalogue lines with a year whose film has no cache row of either status.

    Failed attempts count as done.  Lines sharing a film id are all kept.
    """
    dated = catalogue.select(
        "src_order", "movieId", "title", t.release_year("title").alias("release_year")
    ).filter(F.col("release_year").isNotNull())
    # One row per attempted film: the log's repeats of a film collapse map-side before the join.
    attempted = cache.select("movieId").distinct()
    return dated.join(attempted, "movieId", "left_anti").select(
        "src_order", "movieId", "title", "release_year"
    )


def budget_batch(pending: DataFrame, budget: int = schemas.DEFAULT_BUDGET) -> DataFrame:
    """The first ``budget`` pending lines in file order, numbered ``batch_position`` from 1.

    Each task keeps its best ``budget`` lines and one task merges them, so
    that task holds as many short rows as the run may make requests.
    """
    cols = ["src_order", "movieId", "title", "release_year"]
    if budget <= 0:
        return pending.limit(0).select(F.lit(0).alias("batch_position"), *cols)
    chosen = pending.orderBy("src_order").limit(budget)
    position = F.row_number().over(Window.orderBy("src_order"))
    return chosen.select(position.cast("int").alias("batch_position"), *cols)


def retry_failed_lookups(catalogue: DataFrame, cache: DataFrame) -> DataFrame:
    """Lines with a year whose film has no success yet, flagged if it failed before."""
    state = cache.groupBy("movieId").agg(
        F.max((F.col("status") == schemas.STATUS_SUCCESS).cast("int")).alias("_ok"),
        F.max((F.col("status") == schemas.STATUS_FAILED).cast("int")).alias("_failed"),
    )
    dated = catalogue.select(
        "src_order", "movieId", "title", t.release_year("title").alias("release_year")
    ).filter(F.col("release_year").isNotNull())
    joined = dated.join(state, "movieId", "left").filter(F.coalesce(F.col("_ok"), F.lit(0)) == 0)
    return joined.select(
        "src_order", "movieId", "title", "release_year",
        (F.coalesce(F.col("_failed"), F.lit(0)) == 1).alias("had_failure"),
    )


def with_lookup_key(batch: DataFrame) -> DataFrame:
    return batch.withColumn("lookup_title", t.lookup_title("title")).withColumn(
        "lookup_year", F.col("release_year")
    )


def answer_lookups(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Attach each request's provider answer (``http_status``, ``body``); no answer gives nulls.

    The requests are at most one batch, so the answers are reduced to theirs
    before anything else; Spark broadcasts the keys if they are few.
    """
    keys = requests.select("lookup_title", "lookup_year").distinct()
    matched = responses.join(keys, ["lookup_title", "lookup_year"], "left_semi")
    return requests.join(matched, ["lookup_title", "lookup_year"], "left")


def _read_answers(answered: DataFrame) -> DataFrame:
    """Add whether an answer is accepted, ``ok``, and its members, ``_parsed``, as columns, so that all payload columns share them."""
    return answered.withColumns({"ok": r.accepted("http_status", "body"), "_parsed": r.parsed_body("body")})


def parse_responses(responses: DataFrame) -> DataFrame:
    """Accepted flag and typed payload of every provider answer."""
    return _read_answers(responses).select("lookup_title", "lookup_year", "ok", *r.payload_columns("ok", "_parsed"))


def lookup_outcomes(answered: DataFrame, run_id: int, first_src_order: int, *carry: str) -> DataFrame:
    """Lookup log rows for an answered batch: one row per batch line, with the columns ``carry`` as they are.

    ``title`` is the raw title with every `` (YEAR)`` removed; success rows
    carry the parsed payload and failed rows none.
    """
    status = F.when(F.col("ok"), F.lit(schemas.STATUS_SUCCESS)).otherwise(F.lit(schemas.STATUS_FAILED))
    return _read_answers(answered).select(
        F.col("movieId"),
        t.title_cleaned("title").alias("title"),
        F.col("release_year"),
        status.alias("status"),
        *r.payload_columns("ok", "_parsed"),
        F.lit(run_id).cast("long").alias("run_id"),
        (F.lit(first_src_order) + F.col("batch_position") - 1).cast("long").alias("src_order"),
        *carry,
    )


def response_outcome(http_status: str = "http_status", body: str = "body"):
    """Outcome class of a provider answer: http_error, unparsable, not_found, success or other."""
    flag = r.parsed_body(body)["Response"]
    return (
        F.when(F.col(http_status) != 200, "http_error")
        .when(~r.is_json_object(body), "unparsable")
        .when(flag == "False", "not_found")
        .when(flag == "True", "success")
        .otherwise("other")
    )


OUTCOMES = ["http_error", "unparsable", "not_found", "success", "other"]


def lookup_response_quality(responses: DataFrame) -> DataFrame:
    """Answers per outcome class; always one row per class, zero included.

    One pass with one conditional count per class, then unpivoted.
    """
    outcome = responses.select(response_outcome().alias("outcome"))
    counts = outcome.agg(*[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES])
    return counts.unpivot([], OUTCOMES, "outcome", "n").select("outcome", F.col("n").cast("long").alias("n"))


def validate_lookup_responses(responses: DataFrame) -> DataFrame:
    """The first broken field rule of every provider answer, or null when it passes."""
    parsed = r.parsed_body("body")

    def present(member: str):
        v = parsed[member]
        return v.isNotNull() & (v != schemas.PROVIDER_MISSING)

    reason = (
        F.when(F.col("http_status") != 200, "http_error")
        .when(~r.is_json_object("body"), "unparsable")
        .when(parsed["Response"] == "False", "not_found")
        .when(~F.coalesce(parsed["Response"] == "True", F.lit(False)), "bad_response_flag")
        .when(present("Metascore") & ~parsed["Metascore"].rlike(r.ALL_DIGITS), "bad_metascore")
        .when(present("imdbRating") & ~parsed["imdbRating"].rlike(r.DECIMAL_NUMBER), "bad_imdb_rating")
        .when(present("Runtime") & ~parsed["Runtime"].rlike(r.RUNTIME_MINUTES), "bad_runtime")
        .when(present("BoxOffice") & ~parsed["BoxOffice"].rlike(r.DOLLARS), "bad_box_office")
    )
    return responses.select("lookup_title", "lookup_year", "http_status", reason.alias("reason"), "body")


def lookup_runs_summary(cache: DataFrame) -> DataFrame:
    """Per run of the lookup log: attempts, distinct films, successes, failures and its log positions.

    Exact copies of a log row (same ``src_order``) count once, so a row
    appended twice does not inflate a run.
    """
    rows = cache.dropDuplicates(["src_order"])
    success = F.col("status") == schemas.STATUS_SUCCESS
    return rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("movieId").alias("films"),
        F.count_if(success).alias("successes"),
        F.count_if(F.col("status") == schemas.STATUS_FAILED).alias("failures"),
        F.min("src_order").alias("first_src_order"),
        F.max("src_order").alias("last_src_order"),
    )
