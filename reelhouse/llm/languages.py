"""Label the languages of texts, word by word, also where a text mixes several.

A model holds, for each language, how often each letter triple occurs and
which scripts its texts use.  For every word, its script narrows the
candidate languages and the triples score those left.  A Viterbi pass then
labels the words of a text so that their scores are highest after a penalty
for each switch of language; equal neighbours form spans.  The language that
covers most letters is the text's language.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import slices

UNKNOWN = "und"

# First and last code point of the letters of scripts that lie in several places or beside others.
SCRIPTS = [
    ("latin", 0x41, 0x5A), ("latin", 0x61, 0x7A), ("latin", 0xAA, 0xAA), ("latin", 0xB5, 0xB5), ("latin", 0xBA, 0xBA),
    ("latin", 0xC0, 0xD6), ("latin", 0xD8, 0xF6), ("latin", 0xF8, 0x2AF), ("latin", 0x1E00, 0x1EFF),
    ("greek", 0x370, 0x3FF), ("greek", 0x1F00, 0x1FFF), ("cyrillic", 0x400, 0x52F), ("armenian", 0x531, 0x587),
    ("hebrew", 0x5D0, 0x5EA), ("arabic", 0x620, 0x6FF), ("arabic", 0x750, 0x77F), ("devanagari", 0x900, 0x963),
    ("bengali", 0x980, 0x9E3), ("tamil", 0xB80, 0xBE5), ("telugu", 0xC00, 0xC65), ("thai", 0xE01, 0xE4F),
    ("georgian", 0x10A0, 0x10FF), ("hangul", 0x1100, 0x11FF), ("kana", 0x3041, 0x30FF), ("han", 0x3400, 0x4DBF),
    ("han", 0x4E00, 0x9FFF), ("hangul", 0xAC00, 0xD7A3),
]
SCRIPT_NAMES = ["none", *dict.fromkeys(name for name, _, _ in SCRIPTS)]
# Letters and marks of all other scripts count as a script for each 256 code points.
SCRIPT_OF = np.array(
    [len(SCRIPT_NAMES) + (i >> 8) if unicodedata.category(chr(i))[0] in "LM" else 0 for i in range(0x10000)], np.int16
)
for _name, _first, _last in SCRIPTS:
    SCRIPT_OF[_first : _last + 1] = SCRIPT_NAMES.index(_name)
N_SCRIPTS = len(SCRIPT_NAMES) + 256
LOWER = np.array([ord(c) if len(c := chr(i).lower()) == 1 else i for i in range(0x10000)], np.uint32)

BUCKETS = 1 << 16
LABEL_CHARS = 4_000_000  # characters whose words are labelled together; bounds a task's memory
LETTER = re.compile(r"[^\W\d_]")


@dataclass
class Model:
    """``triples``: log share of each hashed triple per language; ``scripts``: which scripts each uses."""

    langs: list[str]
    triples: np.ndarray
    scripts: np.ndarray


def letters_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per character of the joined texts: its script (0: no letter) and the hash of the triple it ends; text starts."""
    codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le"), np.uint32)
    basic = np.where(codes < 0x10000, codes, 0)
    script = SCRIPT_OF[basic]
    plain = np.where(script > 0, LOWER[basic], 32).astype(np.uint32)
    key = plain * np.uint32(0x9E3779B1)
    key[1:] += plain[:-1] * np.uint32(0x85EBCA77)
    key[2:] += plain[:-2] * np.uint32(0xC2B2AE3D)
    key ^= key >> np.uint32(15)
    key *= np.uint32(0x27D4EB2F)
    starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    return script, (key >> np.uint32(16)).astype(np.int32), starts


def words_of(script: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of letters."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], (script > 0).view(np.int8), [0]])))
    return edges[::2], edges[1::2]


def train(labelled: DataFrame, text_col: str, lang_col: str, max_rows: int = 5_000, smoothing: float = 0.5) -> Model:
    """Learn from up to about ``max_rows`` labelled texts of each language, picked by a hash of the text.

    All texts of a rarer language are used.  Rows with a null text or label
    are skipped.  With no labelled row left the model knows no language and
    labels every text ``und``.
    """
    known = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    shares = known.groupBy("lang").count().select("lang", (F.lit(1_000_000.0 * max_rows) / F.col("count")).alias("share"))
    # One row for each language, as the model has, so texts need not be shuffled by theirs.
    picked = known.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share")).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                texts = texts.tolist()
                total = sums.setdefault(lang, np.zeros(BUCKETS + N_SCRIPTS, np.int64))
                for a, b in slices([len(t) for t in texts]):
                    script, key, _ = letters_of(texts[a:b])
                    total[:BUCKETS] += np.bincount(key[script > 0], minlength=BUCKETS)
                    total[BUCKETS:] += np.bincount(script, minlength=N_SCRIPTS)
        for lang, total in sums.items():
            met = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "place": met, "n": total[met]})

    counted = picked.mapInPandas(count, "lang string, place int, n long").groupBy("lang", "place").agg(F.sum("n").alias("n"))
    # One row for each language, of at most as many counts as a model has.
    learned = counted.groupBy("lang").agg(F.collect_list(F.struct("place", "n")).alias("c")).select("lang", "c.place", "c.n")
    rows = sorted(learned.collect())
    counts = np.zeros((len(rows), BUCKETS + N_SCRIPTS), np.int64)
    for total, row in zip(counts, rows, strict=True):
        total[row["place"]] = row["n"]
    triples, scripts = counts[:, :BUCKETS] + smoothing, counts[:, BUCKETS:].astype(float)
    scripts[:, 0] = 0
    share = scripts / np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    return Model(
        [r["lang"] for r in rows],
        np.ascontiguousarray(np.log(triples / triples.sum(axis=1, keepdims=True)).T.astype(np.float32)),
        np.ascontiguousarray((share >= 0.01).T),
    )


def word_scores(model: Model, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of all words of ``texts``: text number, start, end, and a score for each language."""
    script, key, starts = letters_of(texts)
    begin, end = words_of(script)
    doc = np.searchsorted(starts, begin, "right") - 1
    if not len(begin):
        return doc, begin, end, np.zeros((0, len(model.langs)), np.float32)
    scores = np.empty((len(begin), len(model.langs)), np.float32)
    bounds = np.stack([begin, end], axis=1).ravel()  # sums run over words and, thrown away, the gaps between them
    for i in range(len(model.langs)):
        scores[:, i] = np.add.reduceat(model.triples[:, i][key], bounds)[::2]
    fits = model.scripts[script[begin]]
    scores[~fits & fits.any(axis=1, keepdims=True)] -= 1e4
    return doc, begin - starts[doc], end - starts[doc], scores


def best_labels(doc: np.ndarray, scores: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels of the words of many texts at once; ``doc`` ascends.

    Texts are taken longest first, and step t works on word t of all texts
    that have one.
    """
    _, first, length = np.unique(doc, return_index=True, return_counts=True)
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    active = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), "left")
    total = np.zeros((len(first), scores.shape[1]), np.float32)
    best = np.zeros(len(scores), np.int16)
    jumped = np.zeros(scores.shape, bool)
    for t, n in enumerate(active):
        at, now = first[:n] + t, total[:n]
        lead = now.argmax(axis=1)
        other = now[np.arange(n), lead][:, None] - penalty
        best[at], jumped[at] = lead, other > now
        now = np.maximum(now, other) + scores[at]
        total[:n] = now - now.max(axis=1, keepdims=True)
    label, state = np.empty(len(scores), np.int16), total.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        at, now = first[: active[t]] + t, state[: active[t]]
        label[at] = now
        state[: active[t]] = np.where(jumped[at, now], best[at], now)
    return label


def label_batch(model: Model, texts: list[str], penalty: float) -> pd.DataFrame:
    """Language, its share of the letters, and spans of each text."""
    n, k = len(texts), len(model.langs)
    lang, score, spans = [UNKNOWN] * n, np.zeros(n), [""] * n
    if not k:
        return pd.DataFrame({"lang_pred": lang, "score": score, "spans": spans})
    parts = []
    for a, b in slices([len(t) for t in texts]):
        doc, begin, end, scores = word_scores(model, texts[a:b])
        parts.append((doc + a, begin, end, scores))
    doc, begin, end, scores = (np.concatenate(x) for x in zip(*parts, strict=True))
    label = best_labels(doc, scores, penalty)
    share = np.bincount(doc * k + label, weights=end - begin, minlength=n * k).reshape(n, k)
    letters = share.sum(axis=1)
    top = share.argmax(axis=1)
    score = np.where(letters > 0, share.max(axis=1) / np.maximum(letters, 1), 0.0)
    opens = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (label[1:] != label[:-1])]) if len(doc) else doc
    closes = np.r_[opens[1:], len(doc)] - 1 if len(doc) else doc
    for d, i, a, b in zip(doc[opens].tolist(), label[opens].tolist(), begin[opens].tolist(), end[closes].tolist(), strict=True):
        spans[d] += f"{',' if spans[d] else ''}{model.langs[i]}:{a}:{b}"
    for i in range(n):  # letters of a script not listed above leave the first language, with score 0
        if letters[i] or LETTER.search(texts[i]):
            lang[i] = model.langs[top[i]]
    return pd.DataFrame({"lang_pred": lang, "score": score, "spans": spans})


def predict(docs: DataFrame, model: Model, text_col: str = "text", penalty: float = 12.0, out_col: str = "language") -> DataFrame:
    """``docs`` with ``out_col``: struct of ``lang_pred``, ``score`` (0 to 1) and ``spans`` (``lang:start:end``).

    A text that is null or has no letter is ``und`` with score 0.  Rows and
    other columns stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang_pred:string,score:double,spans:string>")
    def label(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            plain = [t or "" for t in batch]
            parts = [label_batch(shared.value, plain[a:b], penalty) for a, b in slices([len(t) for t in plain], LABEL_CHARS)]
            yield pd.concat(parts, ignore_index=True)

    return docs.withColumn(out_col, label(F.col(text_col)))
