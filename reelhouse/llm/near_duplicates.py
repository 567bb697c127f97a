"""Group near-duplicate texts by weighted MinHash signatures.

Each text is a weighted set of five-word shingles; a shingle weighs as often
as it occurs.  Darts are thrown at every element: the ranks and places at
which they land depend on the element's hash alone, and a heavier element has
a larger region to catch them.  The earliest dart in each of a fixed number
of coordinates makes the signature, and two signatures agree in a coordinate
with the probability of the sets' weighted Jaccard similarity.  A text needs
only about as many darts as there are coordinates, times their logarithm,
however long it is.

Texts that agree in a band of coordinates share a bucket.  In each bucket all
members are compared with two leaders, on their exact shingles; alike pairs are
links, and connected texts form a class.

Where that leaves members of a bucket in different classes, they can still be
alike, as copies within a large group of texts that share a template are.  They
meet by their rarest shingles: two alike texts have one in common among the
first few of each, in any order that holds for all texts.  With common
shingles last, a template brings hardly any texts together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import mixed, slices
from reelhouse.llm.components import connected_components
from reelhouse.llm.shingles import shingle_hashes, similarities
from reelhouse.session import ensure_checkpoint_dir

BANDS = 25
ROWS = 5  # at similarity 0.8, all bands miss a pair once in 20,000 times
SLOT_BITS = 18  # shingles are counted in so many slots by their hash; the counts only set an order


def signatures(texts: list[str], coordinates: int) -> np.ndarray:
    """The earliest dart in each coordinate, a row for each text; rows of texts without words are 0."""
    doc, element = shingle_hashes(texts)
    weight = np.bincount(doc, minlength=len(texts))
    found = np.zeros((len(texts), coordinates), np.uint64)
    # Enough darts that few coordinates stay empty; where one does, the text's time doubles.
    until = coordinates * (np.log(coordinates) + 2) / np.maximum(weight, 1)
    open_texts = weight > 0
    while open_texts.any():
        chosen = open_texts[doc]
        owner, dart, rank = doc[chosen], element[chosen], np.zeros(chosen.sum())
        owners, ranks, darts = [], [], []
        while len(owner):
            dart = mixed(dart + np.uint64(0x9E3779B97F4A7C15))
            rank = rank - np.log(((dart >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53))
            inside = rank <= until[owner]
            owner, dart, rank = owner[inside], dart[inside], rank[inside]
            owners.append(owner)
            ranks.append(rank)
            darts.append(dart)
        owner, rank, dart = np.concatenate(owners), np.concatenate(ranks), np.concatenate(darts)
        cell = owner * coordinates + (mixed(dart ^ np.uint64(BANDS)) % np.uint64(coordinates)).astype(np.int64)
        order = np.lexsort((dart, rank, cell))
        cell = cell[order]
        earliest = order[np.r_[True, cell[1:] != cell[:-1]]] if len(order) else order
        cell = np.unique(cell)
        found.reshape(-1)[cell] = dart[earliest]
        full = np.bincount(cell // coordinates, minlength=len(texts)) == coordinates
        open_texts &= ~full
        until[open_texts] *= 2
    return found


def band_keys(texts: list[str], bands: int, rows: int) -> np.ndarray:
    """One hash for each band of a text's signature."""
    parts = signatures(texts, bands * rows).reshape(len(texts), bands, rows)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for i in range(rows):
        key = mixed(key * np.uint64(31) + parts[:, :, i])
    return key.view(np.int64)


def _sign(batches: Iterator[pd.DataFrame], bands: int, rows: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch["text"].tolist()
        for a, b in slices([len(t) for t in texts]):
            yield batch.iloc[a:b][["doc_id", "text_key"]].assign(bands=list(band_keys(texts[a:b], bands, rows)))


def _alike(batches: Iterator[pd.DataFrame], least: float) -> Iterator[pd.DataFrame]:
    for batch in batches:
        left, right = batch["left_text"].tolist(), batch["right_text"].tolist()
        for a, b in slices([len(x) + len(y) for x, y in zip(left, right, strict=True)]):
            part = batch.iloc[a:b][["a", "b"]]
            yield part[similarities(left[a:b], right[a:b]) >= least]


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _count_slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(1 << SLOT_BITS, np.int64)
    for batch in batches:
        texts = batch["text"].tolist()
        for a, b in slices([len(t) for t in texts]):
            total += np.bincount(_slots(shingle_hashes(texts[a:b])[1]), minlength=len(total))
    used = np.flatnonzero(total)
    yield pd.DataFrame({"slot": used, "n": total[used]})


def rarest_shingles(texts: list[str], common: np.ndarray, least: float) -> pd.DataFrame:
    """Of each text the first shingles, rare ones first, one of which any text alike by ``least`` must share.

    ``size`` is the number of all shingles of the text, ``place`` the place in their order.
    """
    doc, shingle = shingle_hashes(texts)
    order = np.lexsort((shingle, common[_slots(shingle)], doc))
    doc, shingle = doc[order], shingle[order]
    counts = np.bincount(doc, minlength=len(texts))
    size, place = counts[doc], np.arange(len(doc)) - (np.cumsum(counts) - counts)[doc]
    kept = size - place >= least * size - 1e-6
    return pd.DataFrame({"doc": doc[kept], "shingle": shingle[kept].view(np.int64), "size": size[kept], "place": place[kept]})


def pairs_by_rare_shingles(texts: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of rows (member, component, text) in different components, with all that are alike by ``least``."""
    common = np.zeros(1 << SLOT_BITS, np.int64)
    counted = texts.select("text").mapInPandas(_count_slots, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    common[counted["slot"].to_numpy(np.int64)] = counted["n"].to_numpy(np.int64)
    shared = texts.sparkSession.sparkContext.broadcast(common)

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            plain = batch["text"].tolist()
            for a, b in slices([len(t) for t in plain]):
                rare = rarest_shingles(plain[a:b], shared.value, least)
                owner = batch.iloc[a:b][["member", "component"]].iloc[rare.pop("doc")].reset_index(drop=True)
                yield pd.concat([owner, rare], axis=1)

    rare = texts.mapInPandas(first, "member long, component long, shingle long, size long, place long").checkpoint()
    # A pair has a text outside the shingle's most frequent component, so a large class is not joined with itself.
    met = (
        rare.groupBy("shingle", "component").count().groupBy("shingle")
        .agg(F.max_by("component", "count").alias("main"), F.count("*").alias("components")).where("components > 1").select("shingle", "main")
    )
    rows = rare.join(met, "shingle").withColumn("apart", F.col("component") != F.col("main")).drop("main").checkpoint()
    # The first shingle that two alike texts share leaves enough shingles behind it in both; in the
    # shorter text it stands earlier still.
    share = least / (1 + least)
    short, long = rows.where(F.col("size") - F.col("place") >= 2 * share * F.col("size") - 1e-6).alias("s"), rows.alias("l")
    fits = F.expr(f"""s.shingle = l.shingle AND s.component <> l.component AND s.size <= l.size
        AND least(s.size - s.place, l.size - l.place) >= {share} * (s.size + l.size) - 1e-6""")
    both = short.where("apart").join(long, fits).select("s.member", F.col("l.member").alias("other")).union(
        short.where("NOT apart").join(long.where("apart"), fits).select("s.member", F.col("l.member").alias("other"))
    )
    return both.select(F.least("member", "other").alias("a"), F.greatest("member", "other").alias("b")).distinct()


def near_duplicate_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """Every row's id with ``class_id``, the least id among the texts linked to it.

    A text without a near duplicate is a class of its own.  A null text
    counts as empty; texts without words are alike only if they are equal.  A
    row with a null id joins the class of its text if another row has that
    text, and else has a null class.  Rows keep their number.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.md5(text).alias("text_key"), text.alias("text"))
    signed = source.mapInPandas(
        lambda batches: _sign(batches, bands, rows), "doc_id long, text_key string, bands array<long>"
    ).checkpoint()
    # Equal texts are one member of their buckets, under their least id.
    members = signed.where("doc_id IS NOT NULL").groupBy("text_key").agg(F.min("doc_id").alias("member"), F.any_value("bands").alias("bands"))
    entries = members.select("member", F.posexplode("bands").alias("band", "bucket")).checkpoint()
    # The least and the greatest member lead a bucket.  Bands deal the members of a large group
    # into different buckets, so each of them meets many leaders.
    leads = (
        entries.groupBy("bucket").agg(F.min("member").alias("least"), F.max("member").alias("greatest")).where("least < greatest")
        .select("bucket", F.explode(F.array("least", "greatest")).alias("leader")).checkpoint()
    )
    pairs = (
        entries.join(leads, "bucket").where("member <> leader")
        .select(F.least("member", "leader").alias("a"), F.greatest("member", "leader").alias("b")).distinct().checkpoint()
    )
    texts = source.where("doc_id IS NOT NULL").select("doc_id", "text")

    def alike(pairs: DataFrame, texts: DataFrame) -> DataFrame:
        compared = (
            pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("right_text")), "b")
            .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("left_text")), "a")
        )
        return compared.mapInPandas(lambda batches: _alike(batches, least), "a long, b long")

    classes = connected_components(alike(pairs, texts))
    placed = members.select("text_key", "member").join(classes, F.col("member") == F.col("node"), "left").select(
        "text_key", "member", F.coalesce("component", "member").alias("component")
    ).checkpoint()
    # Members that led no bucket and share one with such a member of another class have not met it.
    followers = (
        entries.join(leads.groupBy("bucket").agg(F.min("leader").alias("least"), F.max("leader").alias("greatest")), "bucket")
        .where("member <> least AND member <> greatest").select("bucket", "member").join(placed.select("member", "component"), "member")
    )
    mixed_buckets = followers.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    unmet = followers.join(mixed_buckets.select("bucket"), "bucket").select("member", "component").distinct().checkpoint()
    if not unmet.isEmpty():
        unmet_texts = unmet.join(texts, F.col("member") == F.col("doc_id")).select("member", "component", "text").checkpoint()
        component = lambda name: placed.select(F.col("member").alias(name), F.col("component").alias(f"{name}_class"))
        links = alike(pairs_by_rare_shingles(unmet_texts, least), unmet_texts.select(F.col("member").alias("doc_id"), "text")).join(component("a"), "a").join(component("b"), "b")
        joined = connected_components(links.select(F.col("a_class").alias("a"), F.col("b_class").alias("b"))).withColumnRenamed("component", "joined")
        placed = placed.join(joined, F.col("component") == F.col("node"), "left").select(
            "text_key", F.coalesce("joined", "component").alias("component")
        )
    named = placed.select("text_key", F.col("component").alias("class_id"))
    return signed.select("doc_id", "text_key").join(named, "text_key", "left").select("doc_id", "class_id")
