"""Parse raw metadata provider answers into an accepted flag and a typed payload."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.columns import as_column, missing_to_null

# Members of a provider answer that the loader reads, and the payload column
# each one becomes, in payload order.
RESPONSE_MEMBERS = [
    ("imdbID", "imdb_id"),
    ("Director", "director"),
    ("Plot", "plot"),
    ("BoxOffice", "box_office"),
    ("Poster", "poster_url"),
    ("Runtime", "runtime_minutes"),
    ("Metascore", "metascore"),
    ("imdbRating", "imdb_rating"),
]
BODY_SCHEMA = T.StructType(
    [T.StructField("Response", T.StringType())]
    + [T.StructField(member, T.StringType()) for member, _ in RESPONSE_MEMBERS]
)

ALL_DIGITS = r"^[0-9]+\z"
DECIMAL_NUMBER = r"^[0-9]+(\.[0-9]+)?\z"
RUNTIME_MINUTES = r"^([0-9]+) min\z"
DOLLARS = r"^\$[0-9]{1,3}(,[0-9]{3})*\z|^\$[0-9]+\z"


def is_json_object(body: Column | str) -> Column:
    """True when the whole text is one JSON object (not an array, scalar, broken text or an object and more)."""
    text = as_column(body)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone, F.lit(False))


def parsed_body(body: Column | str) -> Column:
    """The answer's string members; non-string JSON values keep their JSON text."""
    return F.from_json(as_column(body), BODY_SCHEMA)


def accepted(http_status: Column | str, body: Column | str) -> Column:
    """An answer counts as a success only on HTTP 200 with ``"Response": "True"``."""
    b = as_column(body)
    return F.coalesce(
        (as_column(http_status) == 200) & is_json_object(b) & (parsed_body(b)["Response"] == "True"),
        F.lit(False),
    )


def integer_score(text: Column) -> Column:
    """Digits-only text as an integer; anything else (``N/A``, ``71.5``) is null."""
    return F.when(text.rlike(ALL_DIGITS), text.try_cast("int"))


def decimal_score(text: Column) -> Column:
    """A plain decimal number as a double; ``7.5/10`` or ``N/A`` give null."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def payload_columns(ok: Column | str, parsed: Column | str) -> list[Column]:
    """The eight typed payload columns of a ``parsed_body``, null unless ``ok``."""
    cols = []
    for member, name in RESPONSE_MEMBERS:
        raw = as_column(parsed)[member]
        if name == "metascore":
            value = integer_score(raw)
        elif name == "imdb_rating":
            value = decimal_score(raw)
        else:
            value = missing_to_null(raw)
        cols.append(F.when(as_column(ok), value).alias(name))
    return cols


def box_office_usd(text: Column | str) -> Column:
    """Box-office text to whole dollars: drop every ``$`` and ``,``; digits only, else null."""
    digits = F.regexp_replace(as_column(text), r"[$,]", "")
    return F.when(digits.rlike(ALL_DIGITS), digits.try_cast("bigint"))


def runtime_min(text: Column | str) -> Column:
    """``<n> min`` to an integer number of minutes, else null."""
    t = as_column(text)
    return F.when(t.rlike(RUNTIME_MINUTES), F.regexp_extract(t, RUNTIME_MINUTES, 1).try_cast("int"))
