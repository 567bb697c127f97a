"""Find personal data in texts by fixed forms and by contexts learned from them.

E-mail addresses, IP addresses, card and phone numbers in their usual forms
are the seeds.  The two words before a seed are a lexical pattern.  Patterns
and the values they stand before make a graph on which Spark scores both
sides in turn: a pattern is as good as the share of its distinct values known
to be of a kind, a value as good as its best pattern.  Patterns that stay
reliable then mark values in other forms, such as ``+``-less phone numbers,
``name [at] host`` addresses, cards with dots or IPv6 addresses.
"""

from __future__ import annotations

import ipaddress
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.session import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")

HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Values in unusual forms, by the kind they could be.
VEILED = {
    0: re.compile(r"[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]+(?: ?(?:\.|[\[(]dot[\])]) ?[\w-]+)+", re.IGNORECASE),
    1: re.compile(
        r"(?<![\w:.])(?:(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{0,4}|[0-9]{1,3}(?: ?[\[(]?(?:\.|dot)[\])]? ?[0-9]{1,3}){3})(?![\w:])", re.IGNORECASE
    ),
    2: re.compile(r"(?<![\w.])[0-9](?:[ ._/-]{0,2}[0-9]){12,18}(?![\w])"),
    3: re.compile(r"(?<![\w.+-])\(?[0-9][0-9 ()./-]{5,20}[0-9](?![\w-])"),
}

SPAN = T.StructType().add("kind", T.IntegerType()).add("start", T.IntegerType()).add("end", T.IntegerType())
MENTION = T.StructType([*SPAN, *T.StructType().add("known", T.BooleanType()).add("pattern", T.StringType()).add("value", T.StringType())])
SCANNED = T.StructType().add("usual", T.ArrayType(SPAN)).add("mentions", T.ArrayType(MENTION))

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    """The check sum that card numbers carry."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def usual_spans(text: str) -> list[Span]:
    """(kind, start, end) of personal data in its usual forms."""
    found: list[Span] = []
    free = 0
    for m in HOST.finditer(text) if "@" in text else ():
        start = m.start()
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            found.append((0, start, m.end()))
            free = m.end()
    found += [(1, m.start(), m.end()) for m in IP.finditer(text) if all(len(n := p.lstrip("0")) <= 3 and int(n or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((2, m.start(), m.end()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((3, m.start(), m.end()))
    return found


def plausible(kind: int, value: str) -> bool:
    """Whether a value in an unusual form can be of its kind at all."""
    digits = re.sub("[^0-9]", "", value)
    if kind == 1:
        if ":" not in value:
            return all(int(n) <= 255 for n in re.findall("[0-9]+", value))
        try:
            return bool(ipaddress.IPv6Address(value)) and any(c.isalnum() for c in value)
        except ValueError:
            return False
    if kind == 2:
        return passes_luhn(digits)
    return kind != 3 or 7 <= len(digits) <= 15


def veiled_spans(text: str, usual: list[Span]) -> list[Span]:
    """Values that could be personal data in another form, clear of the usual ones."""
    found = []
    for kind, form in VEILED.items():
        if kind == 0 and "at]" not in text.lower() and "at)" not in text.lower():
            continue
        for m in form.finditer(text):
            if plausible(kind, m[0]) and all(m.end() <= a or m.start() >= b for _, a, b in usual):
                found.append((kind, m.start(), m.end()))
    return found


def pattern_before(text: str, start: int, words: int = 2) -> str | None:
    """The last words before ``start`` on its line, in lower case; None if there are fewer."""
    line = text[max(0, start - 60) : start].rpartition("\n")[2]
    before = re.findall(r"\w+", line.lower())[-words:]
    return " ".join(before) if len(before) == words else None


@F.pandas_udf(SCANNED)
def _scan(texts: pd.Series) -> pd.DataFrame:
    usual, mentions = [], []
    for text in texts:
        text = text or ""
        spans = usual_spans(text)
        usual.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
        mentions.append([
            {"kind": k, "start": a, "end": b, "known": known, "pattern": pattern_before(text, a), "value": text[a:b].lower()}
            for known, group in ((True, spans), (False, veiled_spans(text, spans))) for k, a, b in group
        ])
    return pd.DataFrame({"usual": usual, "mentions": mentions})


def reliable_patterns(mentions: DataFrame, rounds: int, least: float, seeds: int) -> DataFrame:
    """(kind, pattern) of the contexts whose values are of that kind by at least the share ``least``.

    A pattern also needs ``seeds`` distinct values in a usual form, so that
    chance neighbours teach nothing.
    """
    edges = (
        mentions.where(F.col("pattern").isNotNull())
        .groupBy("kind", "pattern", "value").agg(F.max("known").alias("known"))
        .checkpoint()
    )
    values = edges.groupBy("kind", "value").agg(F.max(F.col("known").cast("double")).alias("score"))
    for turn in range(rounds):
        patterns = edges.join(values, ["kind", "value"]).groupBy("kind", "pattern").agg(
            F.avg("score").alias("trust"), F.count_if("known").alias("seeds")
        ).where(F.col("seeds") >= seeds)
        if turn < rounds - 1:
            values = edges.join(patterns, ["kind", "pattern"], "left").groupBy("kind", "value").agg(
                F.greatest(F.max(F.col("known").cast("double")), F.coalesce(F.max("trust"), F.lit(0.0))).alias("score")
            )
    return patterns.where(F.col("trust") >= least).select("kind", "pattern")


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = 3, least: float = 0.6, seeds: int = 5
) -> DataFrame:
    """Every row's id with its ``usual`` spans and ``all_spans``, which adds those learned contexts reveal.

    Places count code points, the end is exclusive, kinds are places in
    ``KINDS``.  A null or empty text has no spans.  Rows keep their number:
    repeated rows and null ids come back as they are.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    scanned = docs.select(
        F.col(id_col).alias("doc_id"), F.md5(text_col).alias("text_key"), _scan(F.col(text_col)).alias("found")
    ).select("doc_id", "text_key", "found.usual", "found.mentions").checkpoint()
    mentions = scanned.select("text_key", F.explode("mentions").alias("m")).select("text_key", "m.*")
    patterns = reliable_patterns(mentions, rounds, least, seeds)
    # Equal texts reveal equal spans, so finds are gathered once for each distinct text.
    revealed = (
        mentions.where(~F.col("known")).join(patterns, ["kind", "pattern"])
        .groupBy("text_key").agg(F.collect_set(F.struct("kind", "start", "end")).alias("more"))
    )
    return scanned.join(revealed, "text_key", "left").select(
        "doc_id", "usual",
        F.array_sort(F.when(F.col("more").isNull(), F.col("usual")).otherwise(F.array_union("usual", "more"))).alias("all_spans"),
    )


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined by kind in the order of ``KINDS``, then start."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )
