"""Main text of web pages from a tree-structured graphical model.

The block elements of a page are the nodes of a tree. Each node is main text,
a frame around main text, or neither. What the node shows (its tag, its class and id words, how long and
how linked its text is) speaks for one or the other, and parents pass their state on to
their children with a learned probability. Sum-product messages, up the tree
and down again, give every node's exact marginal probability, and the text of nodes
above one half is kept.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html.parser import HTMLParser
from operator import mul, truediv

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.llm.page_samples import sample_pages
from textlens.session import ship_package

BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
# Elements whose text is never read on a page, or belongs to its controls.
UNREAD = set(
    "script style head title noscript template iframe object svg math canvas audio video "
    "button select option textarea datalist".split()
)
# Elements that a slash at the end of their start tag closes. On others it means nothing.
_FOREIGN = {"svg", "math"}
# Elements that can stand in a head. Any other, and text, ends a head whose end tag is left out.
_IN_HEAD = set("base head link meta noscript script style template title".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Blocks that a new one of the same group ends, up to the enclosing list, table or section.
_ENDS = {
    **dict.fromkeys(BLOCKS - {"td", "th", "tr", "li", "dd", "dt", "tbody", "thead", "tfoot"}, {"p"}),
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}
_FENCES = {"ul", "ol", "dl", "table", "body", "html", "div", "article", "section", "main", "aside", "nav", "form"}
# Elements whose end tag also ends the blocks left open inside them.
_ENDS_ALL = BLOCKS | UNREAD
_WORD = re.compile(r"[A-Za-z]+")
_SPACE = re.compile(r"\s+")


_LEAN = 5.0
STATES = FRAME, MAIN, AROUND = 0, 1, 2


def _share(values: list[float]) -> list[float]:
    """Values scaled to sum to one, none of them quite zero."""
    total = sum(values)
    return [max(value / total, 1e-200) for value in values]


class PageTree(HTMLParser):
    """The block elements of a page, their parents before them, and the texts between them in order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.names, self.main = ["html"], [-1], [()], [False]
        self.length, self.linked = [0], [0]
        self.blocks: list[tuple[int, str]] = []
        self._open: list[tuple[str, int]] = [("html", 0)]
        self._unread = self._links = 0
        self._pieces: list[str] = []
        self.feed(html)
        if self.rawdata.startswith("<!--"):  # a comment without an end runs to the end of the page
            self.rawdata = ""
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = _SPACE.sub(" ", "".join(self._pieces)).strip()
        self._pieces.clear()
        if text:
            node = self._open[-1][1]
            self.blocks.append((node, text))
            self.length[node] += len(text)

    def _close(self, at: int) -> None:
        """Close the open elements from position ``at`` on."""
        if any(tag in BLOCKS for tag, _ in self._open[at:]):
            self._end_block()
        for tag, _ in self._open[at:]:
            self._unread -= tag in UNREAD
            self._links -= tag == "a"
        del self._open[at:]

    def _end_head(self) -> None:
        if self._open[-1][0] == "head":
            self._close(len(self._open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _IN_HEAD:
            self._end_head()
        if tag in ("html", "body") and any(tag == opened for opened, _ in self._open):
            self.main[0] |= ("data-main", None) in attrs
            return
        if tag in BLOCKS:
            ended = _ENDS.get(tag, ())
            for at in range(len(self._open) - 1, 0, -1):
                if self._open[at][0] in ended:
                    self._close(at)
                    break
                if self._open[at][0] in _FENCES:
                    break
            self._end_block()
        if tag == "br":
            self._pieces.append(" ")
        if tag in VOID:
            return
        node = self._open[-1][1]
        if tag in BLOCKS:
            named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
            self.tags.append(tag)
            self.parents.append(node)
            self.names.append(tuple(sorted({word.lower() for word in _WORD.findall(named)})))
            self.main.append(any(name == "data-main" for name, _ in attrs))
            self.length.append(0)
            self.linked.append(0)
            node = len(self.tags) - 1
        self._open.append((tag, node))
        self._unread += tag in UNREAD
        self._links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in _FOREIGN:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at][0] == tag:
                self._close(at)
                break
            if tag not in _ENDS_ALL and self._open[at][0] in BLOCKS:
                break

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self._end_head()
        if not self._unread:
            self._pieces.append(data)
            if self._links:
                self.linked[self._open[-1][1]] += len(data)

    def signs(self) -> list[list[str]]:
        """What each node shows, as discrete signs."""
        length, linked = list(self.length), list(self.linked)
        for node in range(len(self.tags) - 1, 0, -1):
            length[self.parents[node]] += length[node]
            linked[self.parents[node]] += linked[node]
        found = []
        for node, tag in enumerate(self.tags):
            share = linked[node] / max(1, length[node])
            own = self.length[node]
            found.append(
                [
                    f"tag {tag}",
                    f"links {0 if share < 0.1 else 1 if share < 0.5 else 2}",
                    f"text {0 if not own else 1 if own < 40 else 2 if own < 120 else 3}",
                    *(f"name {name}" for name in self.names[node]),
                ]
            )
        return found


class PageModel:
    """Node and parent-child potentials, counted on labelled pages.

    A node that isn't main text is either a frame, which has main text
    somewhere below it, or lies around the main text with all it holds.
    """

    def __init__(self, pages: Iterable[str]):
        signs = defaultdict(lambda: [0.0] * len(STATES))
        nodes, steps = [1.0] * len(STATES), [[0.2] * len(STATES) for _ in STATES]
        for page in pages:
            tree = PageTree(page)
            states = self._states(tree)
            for node, shown in enumerate(tree.signs()):
                nodes[states[node]] += 1
                for sign in shown:
                    signs[sign][states[node]] += 1
                if node:
                    steps[states[tree.parents[node]]][states[node]] += 1
        # Rare signs lean towards their share among all nodes, with the weight of a few nodes.
        self._signs = {
            sign: [
                math.log((count + _LEAN * sum(counts) / sum(nodes)) / (total + _LEAN))
                for count, total in zip(counts, nodes)
            ]
            for sign, counts in signs.items()
        }
        self._steps = [[one / sum(row) for one in row] for row in steps]
        self._start = [one / sum(nodes) for one in nodes]

    @staticmethod
    def _states(tree: PageTree) -> list[int]:
        states = [MAIN if main else AROUND for main in tree.main]
        for node in range(len(states) - 1, 0, -1):
            parent = tree.parents[node]
            if states[node] != AROUND and states[parent] == AROUND:
                states[parent] = FRAME
        return states

    def marginals(self, tree: PageTree) -> list[float]:
        """Each node's probability of being main text, by messages up the tree and down again."""
        steps = self._steps
        held = []  # a node's own signs and all that its children tell
        for shown in tree.signs():
            weights = [0.0] * len(STATES)
            for sign in shown:
                for state, weight in enumerate(self._signs.get(sign, ())):
                    weights[state] += weight
            most = max(weights)
            held.append([math.exp(max(-60.0, weight - most)) for weight in weights])
        told: list[list[float]] = [[1.0] * len(STATES)] * len(held)  # what a node tells its parent
        for node in range(len(held) - 1, 0, -1):
            own, parent = held[node], tree.parents[node]
            told[node] = _share([sum(map(mul, row, own)) for row in steps])
            held[parent] = _share(list(map(mul, held[parent], told[node])))
        beliefs = [_share(list(map(mul, held[0], self._start)))]
        for node in range(1, len(held)):
            # What the parent knows without this node.
            rest = _share(list(map(truediv, beliefs[tree.parents[node]], told[node])))
            down = [sum(map(mul, rest, column)) for column in zip(*steps)]
            beliefs.append(_share(list(map(mul, held[node], down))))
        return [belief[MAIN] for belief in beliefs]

    def text(self, html: str | None) -> str:
        """The main text: its blocks in page order, one to a line."""
        if not html:
            return ""
        tree = PageTree(html)
        chance = self.marginals(tree)
        return "\n".join(text for node, text in tree.blocks if chance[node] >= 0.5)


@lru_cache(maxsize=1)
def default_model() -> PageModel:
    """The model trained on the sample pages."""
    return PageModel(sample_pages())


def extract_text(
    pages: DataFrame, model: PageModel | None = None, key: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """Extract the main text of every whole page.

    Columns: key, url, text (empty for null pages and pages without main
    text) and n_chars, its length in code points.
    """
    ship_package(pages.sparkSession)
    use = model or default_model()
    kind = pages.schema[key].dataType.simpleString()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [use.text(page) for page in part.column(2).to_pylist()]
                lengths = pa.array(map(len, texts), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:2], pa.array(texts, pa.string()), lengths], ["key", "url", "text", "n_chars"]
                )

    return (
        pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html"))
        .mapInArrow(extract, f"key {kind}, url string, text string, n_chars long")
        .withColumnRenamed("key", key)
        .withColumnRenamed("url", url)
    )
