"""Consecutive numbering of a whole table in a sort order, without one global task.

Spark's ``row_number()`` over an unpartitioned window pulls every row into one
task.  Here the table is range-partitioned on the sort key and sorted within
partitions, and the result is checkpointed so that partition contents are
fixed.  A row's number is its position in its partition plus the rows of all
partitions before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import ensure_checkpoint_dir

PLACE = "_place"
PLACE_BITS = 33  # monotonically_increasing_id holds the partition above these bits, the row below


def consecutive_ids(df: DataFrame, order: list[Column], id_col: str) -> DataFrame:
    """Add ``id_col``: 1-based position of each row in ``order`` over the whole table.

    Rows equal in every sort key are numbered in an arbitrary but fixed
    order.  Their position in the input breaks the tie, so a row repeated a
    great many times is spread over partitions like any others.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    ranged = (
        tied.repartitionByRange(*order, F.col("_tie"))
        .sortWithinPartitions(*order, "_tie")
        .drop("_tie")
        .withColumn(PLACE, F.monotonically_increasing_id())
        .checkpoint()
    )
    part = F.shiftright(PLACE, PLACE_BITS).alias("_part")
    # One row for each partition.
    counts = ranged.groupBy(part).count()
    before = counts.select(
        "_part", (F.sum("count").over(Window.orderBy("_part")) - F.col("count")).alias("_before")
    )
    row = F.col(PLACE).bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return (
        ranged.withColumn("_part", part).join(before, "_part")
        .withColumn(id_col, F.col("_before") + row + 1)
        .drop("_part", "_before", PLACE)
    )
