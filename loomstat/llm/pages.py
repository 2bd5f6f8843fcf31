"""Main text of web pages, chosen by a conditional random field over the page's text blocks.

A page is read as a sequence of leaf blocks, each with the tags and class names around it. A
linear-chain model scores every block from those and from its own text, and scores neighbours
that belong together, so a one-word paragraph inside an article stays. Viterbi decoding picks
the best labelling of the whole page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.llm.page_layouts import example_pages
from loomstat.sources.tables import read_table

_HIDDEN = {"noscript", "template", "textarea", "select", "datalist", "svg", "iframe", "object"}
_RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
           "kbd", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
           "script", "style", *_HIDDEN}
_MAIN_MARK = "data-main"
_NAME_PART = re.compile(r"[a-z]+")


@dataclass
class Block:
    """A run of text without block-level markup, and what surrounds it."""

    text: str
    around: frozenset[str]
    linked: float
    main: bool


# Comments and declarations, end tags, and start tags with their attributes. What is never closed
# runs to the end of the page, so that any page is read in one pass.
_MARKUP = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?][^>]*(?:>|\Z) | </(?P<end>[a-z][^\s/>]*)?[^>]*(?:>|\Z)
    | <(?P<start>[a-z][^\s/>]*)(?P<attributes>(?:=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))|[^>])*)(?P<closed>>|\Z)""",
                     re.I | re.S | re.X)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']\S*)))?""")


class _BlockReader:
    """Collects leaf blocks; tolerates tags that are never closed or never opened."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.open: list[tuple[str, frozenset[str]]] = [("", frozenset())]
        self.depth: Counter = Counter()
        self.parts: list[str] = []
        self.linked = 0

    def read(self, html: str) -> list[Block]:
        place = 0
        while markup := _MARKUP.search(html, place):
            self.add_text(html[place:markup.start()])
            place = markup.end()
            if markup["end"]:
                self.end_tag(markup["end"].lower())
            elif markup["start"] and markup["closed"]:
                tag = markup["start"].lower()
                self.start_tag(tag, markup["attributes"])
                if tag in _RAW:
                    end = re.compile(f"</{tag}", re.I).search(html, place)
                    inside, place = place, end.start() if end else len(html)
                    if tag == "title":
                        self.add_text(html[inside:place])
        self.add_text(html[place:])
        self.finish_block()
        return self.blocks

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag not in _INLINE and not self.hidden():
            self.finish_block()
            if tag in ("p", "li") or self.depth["p"] and tag != "br":
                self._close("li" if tag == "li" else "p", until={"ul", "ol", "table", "div", "article"})
        if tag in _VOID:
            return
        own = {"<" + tag} if tag not in _INLINE else set()
        for name, *values in _ATTRIBUTE.findall(attributes):
            if name == _MAIN_MARK:
                own.add(_MAIN_MARK)
            elif name.lower() in ("class", "id", "role"):
                own.update(_NAME_PART.findall("".join(values).lower()))
        around = self.open[-1][1]
        self.open.append((tag, around | own if own - around else around))
        self.depth[tag] += 1

    def end_tag(self, tag: str) -> None:
        if tag not in _INLINE and not self.hidden():
            self.finish_block()
        self._close(tag)

    def _close(self, tag: str, until: set[str] = frozenset()) -> None:
        if not self.depth[tag]:
            return
        place = len(self.open) - 1
        while self.open[place][0] != tag:
            if self.open[place][0] in until:
                return
            place -= 1
        for name, _ in self.open[place:]:
            self.depth[name] -= 1
        del self.open[place:]

    def hidden(self) -> bool:
        return any(self.depth[tag] for tag in _HIDDEN)

    def add_text(self, data: str) -> None:
        if data and not self.hidden():
            data = unescape(data)
            self.parts.append(data)
            if self.depth["a"]:
                self.linked += len(data)

    def finish_block(self) -> None:
        whole = "".join(self.parts)
        text = " ".join(whole.split())
        if text:
            around = self.open[-1][1]
            self.blocks.append(Block(text, around, self.linked / len(whole), _MAIN_MARK in around))
        self.parts, self.linked = [], 0


def read_blocks(html: str | None) -> list[Block]:
    """The leaf blocks of a page in order; character references are decoded.

    Any text is read, however broken its markup. Scripts, styles, hidden parts and the contents of
    form fields hold no blocks.
    """
    return _BlockReader().read(html or "")


def page_features(blocks: list[Block]) -> list[list[str]]:
    """What is known of each block: its own text, the tags and names around it, and its neighbours."""
    sizes = [min((b.text.count(" ") + 1).bit_length(), 7) for b in blocks]
    links = [round(b.linked * 2) for b in blocks]
    titles = [i for i, b in enumerate(blocks) if "<h1" in b.around]
    features = []
    for i, block in enumerate(blocks):
        own = ["any", f"words {sizes[i]}", f"linked {links[i]}", f"ends {block.text[-1] in '.!?:;'}",
               *(block.around - {_MAIN_MARK})]
        if "©" in block.text:
            own.append("copyright sign")
        if titles and i < titles[0]:
            own.append("before the title")
        for side, near in (("after", i - 1), ("before", i + 1)):
            if 0 <= near < len(blocks):
                own.append(f"{side} words {sizes[near]} linked {links[near]}")
        features.append(own)
    return features


@dataclass
class BlockModel:
    """Weights of the chain: how much each feature, start and transition speaks for main text.

    With two labels only differences count, so every feature needs one weight.
    """

    numbers: dict[str, int]
    weights: np.ndarray
    stay: np.ndarray
    """Score of label b after label a, as stay[a, b]."""

    def scores(self, features: list[str]) -> float:
        return sum(self.weights[self.numbers[f]] for f in features if f in self.numbers)

    def main_blocks(self, blocks: list[Block]) -> list[bool]:
        """The most likely labelling of a page's blocks (Viterbi)."""
        (oo, om), (mo, mm) = self.stay.tolist()
        other = main = 0.0
        came: list[tuple[bool, bool]] = []
        for features in page_features(blocks):
            own = self.scores(features)
            came.append((main + mo > other + oo, main + mm > other + om))
            other, main = max(other + oo, main + mo), max(other + om, main + mm) + own
        label, labels = main > other, []
        for to_other, to_main in reversed(came):
            labels.append(label)
            label = to_main if label else to_other
        return labels[::-1]


def fit_block_model(pages: list[list[Block]], epochs: int = 15, rate: float = 0.3,
                    decay: float = 1e-3, dropout: float = 0.3, seed: int = 3) -> BlockModel:
    """Maximise the likelihood of the pages' labels by stochastic gradient steps.

    Random features are left out in every step, so that no single tag decides alone.
    """
    numbers: dict[str, int] = {}
    coded = [([np.array([numbers.setdefault(f, len(numbers)) for f in features]) for features in page_features(page)],
              np.array([int(b.main) for b in page])) for page in pages if page]
    weights, stay = np.zeros(len(numbers)), np.zeros((2, 2))
    rng = np.random.default_rng(seed)
    for epoch in range(epochs):
        step = rate / (1 + epoch / 3)
        for i in rng.permutation(len(coded)):
            features, labels = coded[i]
            features = [f[rng.random(len(f)) >= dropout] for f in features]
            own = np.array([weights[f].sum() for f in features])
            chance, pairs = _marginals(own, stay)
            for f, error in zip(features, labels - chance):
                weights[f] += step * error
            seen = np.zeros((2, 2))
            np.add.at(seen, (labels[:-1], labels[1:]), 1)
            stay += step * (seen - pairs) / len(labels)
        weights *= 1 - decay
    return BlockModel(numbers, weights * (1 - dropout), stay)


def _marginals(own: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of main text per block, and expected transitions (forward-backward)."""
    n = len(own)
    factor = np.exp(np.stack([np.zeros(n), np.clip(own, -50, 50)], 1))
    change = np.exp(stay)
    ahead, back = np.empty((n, 2)), np.ones((n, 2))
    ahead[0] = factor[0] / factor[0].sum()
    for i in range(1, n):
        value = (ahead[i - 1] @ change) * factor[i]
        ahead[i] = value / value.sum()
    for i in range(n - 2, -1, -1):
        value = change @ (factor[i + 1] * back[i + 1])
        back[i] = value / value.sum()
    both = ahead * back
    pairs = ahead[:-1, :, None] * change * (factor[1:] * back[1:])[:, None, :]
    return (both / both.sum(1, keepdims=True))[:, 1], (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)


@lru_cache(maxsize=1)
def default_model() -> BlockModel:
    """The model trained on the built-in example pages."""
    return fit_block_model([read_blocks(page) for page in example_pages()])


def main_text(html: str | None, model: BlockModel) -> str:
    """The blocks of the main text, one per line."""
    blocks = read_blocks(html)
    return "\n".join(b.text for b, main in zip(blocks, model.main_blocks(blocks)) if main)


def _text_batches(batches: Iterator[pa.RecordBatch], model: BlockModel):
    for batch in batches:
        texts = [main_text(h.as_py(), model) for h in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
             pa.array([len(t) for t in texts], pa.int64())], names=["id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame, model: BlockModel | None = None, id_col: str = "page_id",
                      url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every row of ``pages``: id, url, ``text`` and ``n_chars`` (its code points).

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are left
    out. White space in a block becomes one space and blocks are joined by line breaks. Null
    and empty pages, and pages without main text, give an empty text; other columns are not read.
    """
    slim = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.col(html_col).cast("string"))
    columns = f"id {slim.schema['id'].dataType.simpleString()}, url string, text string, n_chars long"
    return (slim.mapInArrow(partial(_text_batches, model=model or default_model()), columns)
            .withColumnRenamed("id", id_col).withColumnRenamed("url", url_col))


def page_texts_from(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of all ``pages``."""
    return extract_main_text(read_table(spark, base_dir, "pages"))
