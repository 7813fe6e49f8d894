"""Main text of HTML pages, chosen by gradient-boosted trees over DOM nodes.

Every block of a page gets features: its tag, the words of its class, id and
role attributes, text and link density of its subtree, depth, and how it
compares with its siblings.  Boosted trees give the chance that a block holds
main text given that its parent does.  Decoding goes from the leaves up and
keeps the likeliest consistent choice: a block is kept only if all blocks around
it are, and dropping a block drops all that is in it.
"""

from __future__ import annotations

import math
import random
import re
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sediment.llm import page_layouts

# Elements that never hold readable text.  All that can stand in a head is here or
# in VOID, so a head needs no end tag: what else follows it belongs to the body.
UNREAD = frozenset(("script", "style", "noscript", "noframes", "template", "title", "svg", "math",
                    "iframe", "object", "canvas", "audio", "video", "select", "button", "textarea",
                    "datalist"))
# Elements that stand inside a line of text.
INLINE = frozenset(("a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em",
                    "font", "i", "ins", "kbd", "label", "mark", "nobr", "q", "ruby", "rb", "rp", "rt",
                    "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
                    "var"))
VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
                  "source", "track", "wbr"))
# An element that ends an open one of the listed kinds, up to the given border.
ENDS = {"li": (("li",), ("ul", "ol")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
        "tr": (("tr", "td", "th"), ("table",)), "td": (("td", "th"), ("tr", "table")),
        "th": (("td", "th"), ("tr", "table"))}
TAGS = ("article", "main", "section", "div", "p", "h1", "h2", "h3", "ul", "li", "table", "nav",
        "header", "footer", "aside", "form", "blockquote", "body")
NAMES = tuple(sorted({part for names in (page_layouts.ARTICLE_NAMES, *page_layouts.ASIDE_NAMES.values())
                      for name in names for part in name.split("-")}))
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_COLUMN = {name: k for k, name in enumerate((*TAGS, *NAMES))}
N_FEATURES = len(_COLUMN) + 8


class Block:
    """A block element, or a stretch of text between block elements."""

    __slots__ = ("tag", "names", "parent", "blocks", "text", "chars", "linked", "depth", "main")

    def __init__(self, tag: str, names: str, parent: Block | None, main: bool = False):
        self.tag, self.names, self.parent, self.main = tag, names, parent, main
        self.depth = parent.depth + 1 if parent else 0
        self.blocks: list[Block] = []
        self.text: list[str] = []
        self.chars = self.linked = 0


class _Reader(HTMLParser):
    """Builds the tree of blocks.  Missing end tags are implied as browsers do."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Block("html", "", None)
        self.line: Block | None = None
        self.unread = ""
        self.unread_depth = self.links = 0

    def handle_starttag(self, tag, attrs):
        if self.unread:
            self.unread_depth += tag == self.unread
            return
        if tag in UNREAD:
            self.unread, self.unread_depth = tag, 1
            return
        if tag == "a":
            self.links = 1
        if tag == "br":
            self.handle_data(" ")
        if tag in INLINE or tag in VOID and tag != "hr" or tag in ("html", "head"):
            return
        self.line, self.links = None, 0
        if tag == "hr":
            return
        if tag in ENDS:
            self._close(*ENDS[tag])
        elif self.at.tag == "p":
            self.at = self.at.parent
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        block = Block(tag, names, self.at, self.at.main or any(k == "data-main" for k, _ in attrs))
        self.at.blocks.append(block)
        self.at = block

    def handle_startendtag(self, tag, attrs):
        if tag in VOID or tag in INLINE:
            self.handle_starttag(tag, attrs)
            self.links = 0

    def handle_endtag(self, tag):
        if self.unread:
            self.unread_depth -= tag == self.unread
            if not self.unread_depth:
                self.unread = ""
            return
        if tag == "a":
            self.links = 0
        if tag not in INLINE and tag not in VOID:
            self.line, self.links = None, 0
            self._close((tag,), ())

    def _close(self, tags, borders):
        block = self.at
        while block.parent and block.tag not in borders:
            if block.tag in tags:
                self.at = block.parent
                if not borders:
                    return
            block = block.parent

    def handle_data(self, data):
        if self.unread:
            return
        if self.line is None:
            if data.isspace():
                return
            self.line = Block("#text", "", self.at, self.at.main)
            self.at.blocks.append(self.line)
        self.line.text.append(data)
        self.line.chars += len(data)
        self.line.linked += len(data) * self.links


def blocks_of(html: str) -> list[Block]:
    """All blocks of a page in page order, with the sizes of their subtrees."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    ordered, waiting = [], [reader.root]
    while waiting:
        block = waiting.pop()
        ordered.append(block)
        waiting += reversed(block.blocks)
    for block in reversed(ordered):
        if block.parent:
            block.parent.chars += block.chars
            block.parent.linked += block.linked
            block.parent.main |= block.main
    return ordered


@lru_cache(maxsize=20_000)
def _name_columns(names: str) -> tuple[int, ...]:
    parts = {p.lower() for p in _NAME_PART.findall(names)}
    return tuple(_COLUMN[p] for p in parts if p in NAMES)


def features(blocks: list[Block]) -> np.ndarray:
    """One row for each block: tag, attribute words, densities, depth and the
    comparison with its siblings."""
    rows = np.zeros((len(blocks), N_FEATURES), np.float32)
    for row, block in zip(rows, blocks):
        own = block.parent if block.tag == "#text" and block.parent else block
        if own.tag in TAGS:
            row[_COLUMN[own.tag]] = 1
        for column in _name_columns(own.names) if own.names else ():
            row[column] = 1
        beside = block.parent
        row[-8:] = (math.log1p(block.chars), block.linked / (block.chars or 1), min(block.depth, 30),
                    math.log1p(len(block.blocks)), block.chars / (len(block.blocks) + 1) / 100,
                    block.chars / (beside.chars or 1) if beside else 1,
                    min(len(beside.blocks), 50) if beside else 1, block.tag == "#text")
    return rows


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees of one depth: a feature and a threshold for each split,
    and a value for each leaf."""

    columns: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    start: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total, own = np.full(len(rows), self.start), np.arange(len(rows))
        for columns, thresholds, leaves in zip(self.columns, self.thresholds, self.leaves):
            node = np.zeros(len(rows), np.int64)
            while node[0] < len(columns):
                node = 2 * node + 1 + (rows[own, columns[node]] > thresholds[node])
            total += leaves[node - len(columns)]
        return total


def boost(rows: np.ndarray, truth: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.3,
          bins: int = 16) -> BoostedTrees:
    """Fit logistic gradient boosting: every split is the best of all features
    at ``bins`` quantiles, by second-order gain."""
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins)[:-1])) for c in rows.T]
    binned = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, rows.T)], axis=1)
    splits, width = (1 << depth) - 1, rows.shape[1]
    share = truth.mean()
    start = float(np.log(share / (1 - share)))
    score, built = np.full(len(rows), start), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, curve = truth - chance, chance * (1 - chance) + 1e-9
        columns, thresholds = np.zeros(splits, np.int64), np.full(splits, np.inf)
        node = np.zeros(len(rows), np.int64)
        for k in range(splits):
            inside = np.flatnonzero(node == k)
            if len(inside) >= 20:
                place = (binned[inside] + np.arange(width) * (bins + 1)).ravel()
                sums = [np.bincount(place, np.repeat(v[inside], width), width * (bins + 1))
                        .reshape(width, -1).cumsum(axis=1) for v in (slope, curve)]
                (g, h), (all_g, all_h) = sums, [s[:, -1:] for s in sums]
                gain = g * g / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1)
                column, cut = np.unravel_index(gain.argmax(), gain.shape)
                if gain[column, cut] > all_g[0, 0] ** 2 / (all_h[0, 0] + 1) + 1e-6 \
                        and cut < len(cuts[column]):
                    columns[k], thresholds[k] = column, cuts[column][cut]
            node[inside] = 2 * k + 1 + (rows[inside, columns[k]] > thresholds[k])
        leaf = node - splits
        values = rate * np.bincount(leaf, slope, splits + 1) / (np.bincount(leaf, curve, splits + 1) + 1)
        score += values[leaf]
        built.append((columns, thresholds, values))
    return BoostedTrees(*(np.array([b[k] for b in built]) for k in range(3)), start)


def train(pages: int = 800, seed: int = 19) -> BoostedTrees:
    """Fit on generated example pages.  Only blocks whose parent holds main text
    are examples, as decoding asks only about those."""
    draw, rows, truth = random.Random(seed), [], []
    for _ in range(pages):
        blocks = blocks_of(page_layouts.labelled_page(draw))
        asked = [k for k, b in enumerate(blocks) if b.parent and b.parent.main and b.tag != "body"]
        rows.append(features(blocks)[asked])
        truth += [blocks[k].main for k in asked]
    return boost(np.concatenate(rows), np.array(truth, np.float64))


def decode(blocks: list[Block], log_odds: np.ndarray) -> list[str]:
    """Texts of the kept blocks, in page order."""
    keep = -np.logaddexp(0, -log_odds)
    drop = -np.logaddexp(0, log_odds)
    place = {id(b): k for k, b in enumerate(blocks)}
    total = keep.copy()
    for k in range(len(blocks) - 1, 0, -1):
        total[place[id(blocks[k].parent)]] += max(total[k], drop[k])
    kept = np.zeros(len(blocks), bool)
    texts = []
    for k, block in enumerate(blocks):
        kept[k] = not k or kept[place[id(block.parent)]] and (total[k] >= drop[k] or block.tag == "body")
        if kept[k] and block.text:
            text = " ".join("".join(block.text).split())
            if text:
                texts.append(text)
    return texts


def extract(pages: list[str | None], model: BoostedTrees) -> list[str]:
    """Main text of whole pages: blocks joined by line breaks, with character
    references decoded and white space inside a block made one space.  NULL and
    empty pages, and pages without main text, give an empty text."""
    trees = [blocks_of(page or "") for page in pages]
    if not trees:
        return []
    odds = model.log_odds(np.concatenate([features(blocks) for blocks in trees]))
    ends = np.cumsum([len(blocks) for blocks in trees])
    return ["\n".join(decode(blocks, part)) for blocks, part in zip(trees, np.split(odds, ends[:-1]))]


def main_text(html_col: Column, model: BoostedTrees | None = None) -> Column:
    """Main text of every page in the column."""
    model = model or train()

    def extracted(pages: pa.Array) -> pa.Array:
        texts: list[str] = []
        for start in range(0, len(pages), 100):
            texts += extract(pages[start:start + 100].to_pylist(), model)
        return pa.array(texts, pa.string())

    return F.arrow_udf(extracted, "string")(html_col)
