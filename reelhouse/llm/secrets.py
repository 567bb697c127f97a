"""Find credentials in texts, also behind URL, Unicode, base64 and compressed layers.

Every text is scanned as it stands.  A worklist then unwraps encoded parts,
scans what comes out and unwraps that again, until no new layer appears.  A
layer seen before at the same place is not queued again, so layers that decode
to each other end.  Each decoded character remembers which characters of the original text
it came from; a find in any layer is reported at its place in the original.
"""

from __future__ import annotations

import base64
import bz2
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("assign", "access", "hex")

ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")

URL_ESCAPE = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE_ESCAPE = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}(?![A-Za-z0-9+/_-])={0,2}")

BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}(?:\r?\n[\x20\t]*[A-Za-z0-9+/_-]+)+")

# Compressed layers are read to their end in pieces of this many bytes.  Each piece begins with the
# end of the one before, and no cut goes through an encoded run, so what lies across a cut is whole
# in one of them.
PIECE = 32_000_000
OVERLAP = 8_000_000
RUN_BYTES = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=%\\\r\n-"
STEP = 1_000_000

SPAN = T.StructType().add("start", T.IntegerType()).add("kind", T.IntegerType()).add("end", T.IntegerType())
SCANNED = T.StructType().add("plain", T.ArrayType(SPAN)).add("hidden", T.ArrayType(SPAN))

Span = tuple[int, int, int]


def plain_spans(text: str) -> list[Span]:
    """(start, kind, end) of the credentials that stand in ``text`` itself."""
    found: list[Span] = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


class Layer:
    """A decoded text; character i stems from ``first[i]`` up to ``last[i]`` of the original."""

    def __init__(self, text: str, first: np.ndarray, last: np.ndarray):
        self.text, self.first, self.last = text, first, last

    def replaced(self, parts: list[tuple[int, int, str]]) -> Layer:
        """This layer with each (start, end, decoded) part put in place of its escape."""
        texts, firsts, lasts, at = [], [], [], 0
        for start, end, decoded in parts:
            texts += [self.text[at:start], decoded]
            firsts += [self.first[at:start], np.full(len(decoded), self.first[start])]
            lasts += [self.last[at:start], np.full(len(decoded), self.last[end - 1])]
            at = end
        texts.append(self.text[at:])
        return Layer("".join(texts), np.concatenate([*firsts, self.first[at:]]), np.concatenate([*lasts, self.last[at:]]))


def packed(data: bytes) -> bool:
    """Whether ``data`` begins as gzip, zlib or bzip2 data does."""
    return data[:2] == b"\x1f\x8b" or data[:3] == b"BZh" or data[:1] == b"\x78" and len(data) > 2 and (data[0] * 256 + data[1]) % 31 == 0


def inflated(data: bytes) -> Iterator[bytes]:
    """The content of all members of compressed data in small steps, as far as it is intact."""
    while packed(data):
        bzip = data[:3] == b"BZh"
        unpack = bz2.BZ2Decompressor() if bzip else zlib.decompressobj(47)
        while not unpack.eof:
            try:
                step = unpack.decompress(data, STEP)
            except (zlib.error, OSError, ValueError, EOFError):
                return
            data = b"" if bzip else unpack.unconsumed_tail
            if step:
                yield step
            elif not data and not unpack.eof:
                return
        data = unpack.unused_data.lstrip(b"\0")


def unfolded(data: bytes) -> Iterator[str]:
    """The content of compressed data as texts that overlap, of about ``PIECE`` bytes or one longer encoded run."""
    piece, fresh, limit = bytearray(), False, PIECE
    for step in inflated(data):
        piece += step
        fresh = True
        if len(piece) >= limit:
            begin = min(len(piece) - OVERLAP, len(piece.rstrip(RUN_BYTES)))
            if begin > 0:
                yield piece.decode("utf-8", "replace")
                piece, fresh = piece[begin:], False
            limit = max(PIECE, 2 * len(piece))
    if fresh:
        yield piece.decode("utf-8", "replace")


def as_text(data: bytes) -> str:
    """``data`` as UTF-8, or else with a character for each byte; credentials are ASCII in both."""
    try:
        return data.decode("utf-8")
    except UnicodeDecodeError:
        return data.decode("latin-1")


def wrapped_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """The lines (start, end) of base64 that is wrapped: equally long ones and a shorter last one.

    The first line can be shorter, as other text may stand before it, or not
    belong to the others; such lines are given with and without it.
    """
    for m in WRAPPED.finditer(text) if "\n" in text else ():
        lines = [line.span() for line in BASE64_LINE.finditer(text, m.start(), m.end())]
        size = [b - a for a, b in lines]
        at = 0
        while at < len(lines):
            end = at + 1
            while end < len(lines) and size[end] == size[at]:
                end += 1
            if end < len(lines) and size[end] < size[at]:
                end += 1
            if end - at > 1:
                yield lines[at:end]
            if at and size[at - 1] < size[at]:
                yield lines[at - 1 : end]
            at = end


def from_base64(layer: Layer, runs: list[tuple[int, int]]) -> Iterator[Layer]:
    """What the base64 in the parts ``runs`` of ``layer`` holds, taken together."""
    coded = "".join(layer.text[a:b] for a, b in runs).replace("-", "+").replace("_", "/")
    coded = coded[: len(coded) - (len(coded) % 4 == 1)]
    data = base64.b64decode(coded + "=" * (-len(coded) % 4))
    begin, finish = layer.first[runs[0][0]], layer.last[runs[-1][1] - 1]
    whole = lambda text: Layer(text, np.broadcast_to(begin, len(text)), np.broadcast_to(finish, len(text)))
    unpacked = False
    for text in unfolded(data):
        unpacked = True
        yield whole(text)
    if unpacked:
        return
    decoded = as_text(data)
    if len(decoded) == len(data):  # three bytes from every four characters
        place = np.concatenate([np.arange(a, b) for a, b in runs])
        at = np.arange(len(data))
        yield Layer(decoded, layer.first[place[at * 4 // 3]], layer.last[place[np.minimum((at + 1) * 4 // 3, len(coded) - 1)]])
    else:
        yield whole(decoded)


def unwrapped(layer: Layer) -> Iterator[Layer]:
    """The layers directly inside ``layer``."""
    text = layer.text
    if "%" in text:
        parts = []
        for m in URL_ESCAPE.finditer(text):
            decoded = bytes.fromhex(m[0].replace("%", "")).decode("utf-8", "replace")
            if len(decoded) * 3 == m.end() - m.start():  # single-byte characters keep their own places
                parts += [(m.start() + 3 * i, m.start() + 3 * i + 3, c) for i, c in enumerate(decoded)]
            else:
                parts.append((m.start(), m.end(), decoded))
        if parts:
            yield layer.replaced(parts)
    if "\\" in text:
        parts = [(m.start(), m.end(), chr(int(m[1] or m[2], 16))) for m in UNICODE_ESCAPE.finditer(text)]
        if parts:
            yield layer.replaced(parts)
    for m in BASE64.finditer(text):
        yield from from_base64(layer, [(m.start(), m.start() + len(m[0].rstrip("=")))])
    for runs in wrapped_runs(text):
        yield from from_base64(layer, runs)


def hidden_spans(text: str) -> set[Span]:
    """Credentials that show only after decoding, at their places in ``text``."""
    places = np.arange(len(text))
    work = list(unwrapped(Layer(text, places, places + 1)))
    seen, found = {(text, 0, len(text))}, set()
    while work:
        layer = work.pop()
        if not layer.text:
            continue
        key = layer.text, int(layer.first[0]), int(layer.last[-1])
        if key in seen:
            continue
        seen.add(key)
        found |= {(int(layer.first[a]), k, int(layer.last[b - 1])) for a, k, b in plain_spans(layer.text)}
        work += unwrapped(layer)
    return found


def encoded(text: str) -> bool:
    """Whether ``text`` holds anything that ``unwrapped`` could decode."""
    return bool("%" in text and URL_ESCAPE.search(text) or "\\" in text and UNICODE_ESCAPE.search(text) or BASE64.search(text))


@F.pandas_udf(SCANNED)
def _scan(texts: pd.Series) -> pd.DataFrame:
    plain = [plain_spans(t or "") for t in texts]
    hidden = [sorted(hidden_spans(t) - set(p)) if t and encoded(t) else [] for t, p in zip(texts, plain, strict=True)]
    rows = lambda found: [[{"start": a, "kind": k, "end": b} for a, k, b in spans] for spans in found]
    return pd.DataFrame({"plain": rows(plain), "hidden": rows(hidden)})


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined in order of start, then kind."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id with two span lists: ``plain`` ones and those ``hidden`` in encoded layers.

    Places count code points, the end is exclusive, kinds are places in
    ``KINDS``.  A null or empty text has no spans.  Rows keep their number:
    repeated rows and null ids come back as they are.
    """
    found = docs.select(F.col(id_col).alias("doc_id"), _scan(F.col(text_col)).alias("found"))
    return found.select("doc_id", F.col("found.plain").alias("plain"), F.col("found.hidden").alias("hidden"))


@F.pandas_udf(T.StringType())
def _redact(texts: pd.Series) -> pd.Series:
    return texts.map(redacted, na_action="ignore")


def redacted(text: str, mark: str = "[secret]") -> str:
    """``text`` with every credential, plain or encoded, replaced by ``mark``."""
    spans = set(plain_spans(text)) | (hidden_spans(text) if encoded(text) else set())
    if not spans:
        return text
    kept, at = [], 0
    for start, _, end in sorted(spans):
        if start >= at:
            kept += [text[at:start], mark]
        at = max(at, end)
    return "".join([*kept, text[at:]])


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the credentials in ``text_col`` masked; all rows and other columns stay."""
    return docs.withColumn(text_col, _redact(F.col(text_col)))
