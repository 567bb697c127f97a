"""Release years, cleaned titles and lookup keys derived from catalogue titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.functions.columns import as_column

# A title's release year: four ASCII digits in brackets that end the title,
# optionally followed by one line feed.  ``\z`` is the true end of input; Java's
# ``$`` would also match before a final carriage return.
YEAR_AT_END = r"\(([0-9]{4})\)\n?\z"
# The last bracketed year with the white space around it (any Unicode white space).
TRAILING_YEAR = r"(?U)\s*\([0-9]{4}\)\s*\z"
# Leading or trailing Unicode white space.
OUTER_SPACE = r"(?U)^\s+|\s+\z"
TRAILING_SPACE = r"(?U)\s+\z"
# A bracket followed by four digits anywhere: the title looks dated.
DATED = r"\([0-9]{4}"
YEAR_RANGE = r"\([0-9]{4}-[0-9]{4}\)"


def year_digits(title: Column | str) -> Column:
    """The four year digits ending the title as text, or '' when there are none."""
    return F.regexp_extract(as_column(title), YEAR_AT_END, 1)


def release_year(title: Column | str) -> Column:
    """Integer release year of a title ending in ``(YYYY)``, else null; no range check."""
    digits = year_digits(title)
    return F.when(digits != "", digits.cast("int"))


def title_cleaned(title: Column | str) -> Column:
    """The title with every `` (YYYY)`` of its own release year removed.

    Titles without a year, or with year 0, are returned unchanged; only the
    exact text of a space, the bracketed year digits and the closing bracket
    is removed.
    """
    t = as_column(title)
    digits = year_digits(t)
    needle = F.concat(F.lit(" ("), digits, F.lit(")"))
    return F.when((digits != "") & (digits.cast("int") != 0), F.replace(t, needle, F.lit(""))).otherwise(t)


def lookup_title(title: Column | str) -> Column:
    """Lookup key text: the title without its final bracketed year and outer white space."""
    stripped = F.regexp_replace(as_column(title), TRAILING_YEAR, "")
    return F.regexp_replace(stripped, OUTER_SPACE, "")


def strip_trailing_space(title: Column | str) -> Column:
    return F.regexp_replace(as_column(title), TRAILING_SPACE, "")
