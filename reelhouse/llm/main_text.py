"""Extract the main text of web pages with a minimum cut.

A page is read as a row of text blocks.  A small classifier gives every
block the cost of calling it content and of calling it boilerplate, from the
elements it stands in, its length and its share of link text.  These costs
are the capacities to the two terminals of a graph; neighbouring blocks, and
blocks close to each other in the element tree, are tied by smoothness edges.
The minimum cut is the labelling with the least total cost.
"""

from __future__ import annotations

import html
import math
import re
from collections import deque
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|textarea|select|iframe|object|title)\b[^>]*>.*?(?:</(?P=raw)\b[^>]*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?:[^<>\"']|\"[^\"<]*\"|'[^'<]*')*+)>"
    r"|</?[a-z!?][^<>]*>",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

# Elements whose text runs on in the block around them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr input button".split()
)
VOID = frozenset("area base col embed hr img input link meta param source track wbr br".split())
# Blocks that stand side by side in their parent and close each other.
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre hr figcaption caption summary address".split())

# How much an element speaks for content (above 0) or boilerplate.
ELEMENTS = {
    "article": 6.0, "main": 4.0, "nav": -14.0, "footer": -14.0, "aside": -14.0, "form": -14.0, "header": -5.0,
    "menu": -14.0, "dialog": -14.0,
}
# Words in class, id and role that name boilerplate.
BOILERPLATE = frozenset(
    "ad ads adv advert adverts advertisement advertising banner promo promotion promoted sponsor sponsored sidebar side "
    "menu nav navbar navigation breadcrumb breadcrumbs footer masthead cookie cookies consent gdpr notice notices alert "
    "popup modal overlay newsletter subscribe subscription signup login share sharing social related recommended "
    "recommendations trending widget comment comments reply replies disqus discussion respond pagination pager toolbar "
    "copyright legal disclaimer search complementary contentinfo".split()
)
CONTENT = frozenset("article content main post entry story body text".split())
# Of those words, the ones that also make an article or main element boilerplate.
REMARKS = frozenset(
    "ad ads advert advertisement promo promoted sponsor sponsored related recommended comment comments reply replies".split()
)
# Class names that begin so describe the state or layout of what is around, such as has-sidebar.
STATE = re.compile(r"(?:has|have|had|is|no|not|non|with|without|js|hide|show|when|if)[-_]")
SENTENCE_MARKS = (".", "!", "?", "…", ":", '"', "”", "»", "。")
NAMED = 14.0  # what a boilerplate word costs


@dataclass
class Block:
    path: tuple[int, ...]
    lean: float
    title: bool = False
    named: tuple[int, ...] = ()
    texts: list[str] = field(default_factory=list)
    linked: int = 0


def leaning(tag: str, attrs: str) -> tuple[float, bool]:
    """What an element says about the text inside it, and whether its names call it boilerplate."""
    lean = ELEMENTS.get(tag, 0.0)
    if "=" not in attrs:
        return lean, False
    names = [n for m in NAMES.finditer(attrs) for n in (m[1] or m[2] or m[3] or "").lower().split() if not STATE.match(n)]
    words = {w for n in names for w in re.split(r"[^a-z]+", n)}
    if words & (REMARKS if tag in ("article", "main") else BOILERPLATE) and tag not in ("body", "html"):
        return lean, True
    return lean + (2.0 if words & CONTENT else 0.0), False


def blocks_of(page: str) -> list[Block]:
    """The text blocks of a page in order, each with its chain of elements and what they say.

    An element that is named like boilerplate but holds most of the page's
    text and a main heading or main element was named for its layout, so its
    name does not count.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, int, float, tuple[int, ...]]] = [("", 0, 0.0, ())]
    framing: set[int] = set()
    open_tags: dict[str, int] = {}
    made, at, links, fresh, leaf, title = 0, 0, 0, True, 0.0, False

    def add(raw: str) -> None:
        nonlocal fresh
        if not raw:
            return
        if fresh:
            if raw.isspace():
                return
            blocks.append(Block(tuple(e[1] for e in stack[-12:]), stack[-1][2] + leaf, title, stack[-1][3]))
            fresh = False
        blocks[-1].texts.append(raw)
        if links:
            blocks[-1].linked += len(raw)

    for m in TOKEN.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                links = 0 if m["close"] else 1
            elif tag == "br":
                add(" ")
            continue
        fresh, links, title = True, 0, tag == "h1" and not m["close"]
        if tag in VOID:
            continue
        if tag in ("h1", "main") and not m["close"]:
            framing.update(stack[-1][3])
        if tag in LEAVES:
            lean, named = leaning(tag, m["attrs"])
            leaf = 0.0 if m["close"] else min(0.0, lean - NAMED * named)
        elif not m["close"]:
            made, leaf = made + 1, 0.0
            lean, named = leaning(tag, m["attrs"])
            stack.append((tag, made, stack[-1][2] + lean, (*stack[-1][3], made) if named else stack[-1][3]))
            open_tags[tag] = open_tags.get(tag, 0) + 1
        elif open_tags.get(tag):
            leaf = 0.0
            while True:
                closed = stack.pop()[0]
                open_tags[closed] -= 1
                if closed == tag:
                    break
    add(page[at:])
    held: dict[int, int] = {}
    for block in blocks:
        for element in block.named:
            held[element] = held.get(element, 0) + sum(map(len, block.texts))
    half = sum(len(t) for block in blocks for t in block.texts) / 2
    for block in blocks:
        block.lean -= NAMED * sum(e not in framing or held[e] <= half for e in block.named)
    return blocks


def cost(block: Block, text: str) -> float:
    """Above 0: what calling the block boilerplate costs; below 0: what calling it content costs.

    Long text, whole sentences and the page's title speak for content, links against it.
    """
    links = block.linked / max(1, sum(map(len, block.texts)))
    prose = 1.0 * (text.count(" ") >= 7 and text.endswith(SENTENCE_MARKS)) + 2.0 * block.title
    return block.lean + min(3.0, math.log1p(len(text)) - 3.5) + (prose if block.lean >= 0 else 0.0) - 5.0 * links


def minimum_cut(leans: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes stay on the content side; ``leans`` are capacities to the terminals.

    Flow goes from nodes that lean to content to those that lean to
    boilerplate until no way has room left.  Each turn measures how far every
    node is from spare supply and then fills all shortest ways at once, so few
    turns are needed however long the page is.
    """
    n = len(leans)
    room: list[dict[int, float]] = [{} for _ in range(n)]
    for (i, j), weight in edges.items():
        room[i][j] = room[i].get(j, 0.0) + weight
        room[j][i] = room[j].get(i, 0.0) + weight
    supply, demand = [max(x, 0.0) for x in leans], [max(-x, 0.0) for x in leans]
    while True:
        far = [0 if supply[i] > 1e-9 else -1 for i in range(n)]
        queue, reached = deque(i for i in range(n) if far[i] == 0), False
        while queue:
            i = queue.popleft()
            reached |= demand[i] > 1e-9
            for j, free in room[i].items():
                if free > 1e-9 and far[j] < 0:
                    far[j] = far[i] + 1
                    queue.append(j)
        if not reached:
            return [x >= 0 for x in far]
        left = [list(r) for r in room]  # ways not yet tried from each node
        for start in range(n):
            path = [start] if far[start] == 0 else []
            while path and supply[start] > 1e-9:
                i = path[-1]
                if demand[i] > 1e-9:
                    steps = list(zip(path, path[1:], strict=False))
                    flow = min([supply[start], demand[i], *(room[a][b] for a, b in steps)])
                    supply[start] -= flow
                    demand[i] -= flow
                    for a, b in steps:
                        room[a][b] -= flow
                        room[b][a] += flow
                    full = next((k for k, (a, b) in enumerate(steps) if room[a][b] <= 1e-9), len(steps))
                    del path[full + 1 :]
                    continue
                while left[i] and not (far[left[i][-1]] == far[i] + 1 and room[i][left[i][-1]] > 1e-9):
                    left[i].pop()
                if left[i]:
                    path.append(left[i][-1])
                else:
                    path.pop()
                    if path:
                        left[path[-1]].pop()


def main_text(page: str | None, smoothness: float = 1.0) -> str:
    """The blocks labelled content, white space made single, joined by blank lines."""
    texts, groups, leans = [], [], []
    previous = None
    for block in blocks_of(page or ""):
        text = " ".join(html.unescape("".join(block.texts)).split())
        if not text:
            continue
        lean = cost(block, text)
        # Neighbours in one element that lean the same way share a fate: one node stands for them.
        same = previous is not None and previous[0] == block.path and (previous[1] > 0) == (lean > 0)
        if same:
            leans[-1] += lean
        else:
            leans.append(lean)
            groups.append(block.path)
        previous = (block.path, lean)
        texts.append((len(leans) - 1, text))
    edges: dict[tuple[int, int], float] = {}
    last_in: dict[int, int] = {}
    for i, path in enumerate(groups):
        if i:
            edges[i - 1, i] = smoothness
        inner = path[-1]
        if inner in last_in:  # the next node of the same element, however far apart on the page
            pair = (last_in[inner], i)
            edges[pair] = edges.get(pair, 0.0) + 2.0 * smoothness
        last_in[inner] = i
    kept = minimum_cut(leans, edges)
    return "\n\n".join(text for node, text in texts if kept[node])


@F.pandas_udf(T.StringType())
def _main_text(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each in ``text_col``; the markup column goes.

    A null or empty page, and one without content, has an empty text.  Rows
    keep their number and their other columns.
    """
    text = _main_text(F.col(html_col))
    return pages.select(*[F.col(f"`{c}`") for c in pages.columns if c not in (html_col, text_col)], text.alias(text_col))
