"""Small helpers shared by the column expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.schemas import PROVIDER_MISSING


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: Column | str, token: str = PROVIDER_MISSING) -> Column:
    """The provider writes ``N/A`` for missing text; store it as SQL NULL."""
    col = as_column(c)
    return F.when(col != F.lit(token), col)


def rounded_mean(total: Column, count: Column, digits: int = 1) -> Column:
    """Mean of pre-aggregated sums and counts, rounded half away from zero.

    Sums and counts are combined first and divided once, so partial
    aggregates from many partitions give the same mean as one pass.
    """
    return F.round(F.try_divide(total, count), digits)


def mean(total: Column, count: Column) -> Column:
    return F.try_divide(total, count)
