"""Fingerprints of documents that add up over their paragraphs.

Every paragraph is hashed to a wide vector, and a document's fingerprint is
the sum of its paragraphs' vectors modulo powers of two.  So the order of
paragraphs does not matter, and a paragraph is inserted or deleted by adding
or subtracting its vector.  A vector has two parts:

* two sums of halves of a hash of the whole paragraph, modulo 2**32, which
  tell equal from unequal documents, and
* counters over the paragraph's words of four letters or more: how many there
  are, and for each bit of a 64-bit hash how many words have it set, in 32 bits,
  which no text is long enough to fill.  Twice a counter less the number of words is a random
  projection of the words; two documents' projections correlate as their
  words do, which gives a likeness from the fingerprints alone.

All steps are built-in functions, written as SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAST_KEY = -(1 << 63)

# Sums of the low and the high half of the paragraphs' hashes.
PARAGRAPH_SUMS = """transform(array(0, 32), half -> aggregate(
    filter(split({text}, '\\n'), p -> p <> ''), 0L,
    (total, p) -> (total + (shiftrightunsigned(xxhash64(p), half) & 4294967295L)) & 4294967295L))"""

# Four bit counters share a column, 16 bits each.  A block has 2**14 words, so none runs over.
LOWEST_BITS = 0x0001_0001_0001_0001
BLOCK_BITS = 14
COUNTERS = [f"sum(shiftrightunsigned(hash, {bit}) & {LOWEST_BITS}L)" for bit in range(16)]

# The blocks of one side added up: the number of words, then the counters, two in a number with 32 bits each.
SIDE_SUMS = f"""aggregate(
    filter(blocks, b -> b.side = {{side}}), array_repeat(0L, 33),
    (total, b) -> zip_with(total, concat(
        slice(b.sums, 1, 1), flatten(transform(array(0, 16), shift -> transform(slice(b.sums, 2, 16), c -> shiftrightunsigned(c, shift) & {0xFFFF_0000_FFFF}L)))
    ), (x, y) -> x + y))"""

# Twice each counter less the number of words.
PROJECTION = """transform(
    flatten(transform(array(0, 32), shift -> transform(slice({sums}, 2, 32), c -> shiftrightunsigned(c, shift) & 4294967295L))),
    c -> cast(2 * c - {sums}[0] AS double))"""

DOT = "aggregate(zip_with({x}, {y}, (a, b) -> a * b), 0D, (total, z) -> total + z)"

PRINTED = """lower(concat(
    array_join(transform({paragraphs}, n -> lpad(hex(n), 8, '0')), ''), array_join(transform({sums}, n -> lpad(hex(n), 16, '0')), '')))"""


def likeness(x: str, y: str) -> str:
    """Correlation of two projections, cut to 0 to 1; 0 if a side has no long word."""
    size = f"sqrt({DOT.format(x=x, y=x)} * {DOT.format(x=y, y=y)})"
    return f"coalesce(greatest(0D, least(1D, try_divide({DOT.format(x=x, y=y)}, {size}))), 0D)"


def with_next_text(docs: DataFrame) -> DataFrame:
    """Rows (key, text, ...) with the text of the row that follows by ``key``; the first follows the last.

    Keys cut the table into ranges of about equal size, and each range is
    ordered on its own.  The first row of a range also goes to the range
    before it, as the row that follows its last one.
    """
    spark = docs.sparkSession
    pieces = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(
        F.min("key").alias("least"), F.percentile_approx("key", [i / pieces for i in range(1, pieces)] or [0.5], 10_000).alias("cuts")
    ).first()
    if cuts["least"] is None:
        return docs.withColumns({"next_text": F.col("text"), "range": F.lit(0), "place": F.lit(0)})
    starts = sorted({*cuts["cuts"], cuts["least"]})
    ranges = F.expr(f"size(filter(array({', '.join(f'{s}L' for s in starts)}), s -> s <= key)) - 1")
    placed = docs.withColumn("own", ranges).selectExpr(
        "*",
        f"""explode(if(key IN ({', '.join(f'{s}L' for s in starts)}),
            array(struct(own AS range, 0 AS guard), struct(if(own = 0, {len(starts) - 1}, own - 1) AS range, 1 AS guard)),
            array(struct(own AS range, 0 AS guard)))) AS to""",
    ).select(*docs.columns, "to.range", "to.guard")
    order = Window.partitionBy("range").orderBy("guard", "key", "text")
    return placed.withColumns({"next_text": F.lead("text").over(order), "place": F.row_number().over(order)}).where(F.col("guard") == 0).drop("guard")


def edited(text: Column, next_text: Column) -> Column:
    """``text`` with its last half replaced by as many first characters of ``next_text``."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(next_text, F.lit(1), half))


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of its edited text, with their likeness and that to the next document.

    A null text counts as empty.  Rows with a null id come first in the order
    of documents, rows with equal ids follow each other by text.  Equal
    fingerprints have likeness 1, also of empty texts.
    """
    source = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(id_col).cast("long"), F.lit(LEAST_KEY)).alias("key"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    sides = ("text", "edited", "next_text")
    row = ["range", "place", "doc_id", "n_chars", "edited_sha256", "paragraphs"]
    words = (
        with_next_text(source)
        .withColumn("edited", edited(F.col("text"), F.col("next_text")))
        .selectExpr(
            "range", "place", "doc_id", "cast(length(text) AS bigint) AS n_chars", "sha2(edited, 256) AS edited_sha256",
            f"array({', '.join(PARAGRAPH_SUMS.format(text=t) for t in sides)}) AS paragraphs", f"posexplode(array({', '.join(sides)})) AS (side, t)",
        )
        .selectExpr(*row, "side", r"posexplode(split(t, '\\s+')) AS (position, word)")
        .selectExpr(*row, "side", f"shiftright(position, {BLOCK_BITS}) AS block", "if(length(word) >= 4, xxhash64(word), NULL) AS hash")
    )
    blocks = words.groupBy(*row, "side", "block").agg(F.count("hash").alias("n"), *[F.expr(c).alias(f"c{i}") for i, c in enumerate(COUNTERS)])
    listed = ", ".join(f"coalesce(c{i}, 0L)" for i in range(16))
    summed = (
        blocks.selectExpr(*row, f"struct(side, array(n, {listed}) AS sums) AS b")
        .groupBy(*row).agg(F.collect_list("b").alias("blocks"))
        .selectExpr(*row, *[f"{SIDE_SUMS.format(side=i)} AS s{i}" for i in range(3)])
        .selectExpr("*", *[f"{PROJECTION.format(sums=f's{i}')} AS p{i}" for i in range(3)])
    )
    near = lambda i: f"if(paragraphs[0] = paragraphs[{i}] AND s0 = s{i}, 1D, {likeness('p0', f'p{i}')})"
    return summed.selectExpr(
        "doc_id", "n_chars", "edited_sha256", *[f"{PRINTED.format(paragraphs=f'paragraphs[{i}]', sums=f's{i}')} AS {name}" for i, name in enumerate(("fingerprint", "edited_fingerprint"))],
        f"{near(1)} AS near_edited", f"{near(2)} AS near_next",
    )
