"""Main text of web pages, from a tree-structured graphical model of the page.

Every block element and every stretch of text in it is a node that either belongs to the
main text or does not.  A node depends on its parent, and its looks (tag, words in its class
and id, lengths of texts, share of links) depend on its state.  Sum-product messages up and down the
tree give the exact chance that a node belongs to the main text, given the whole page.
A plain box whose classes say nothing shows instead how many long texts it holds and whether
most of what it holds is links.
Both kinds of potentials are counted on labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm.labelled_pages import PAGES
from sluice.llm.tables import quoted, without

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>|<[!?/a-z][^>]*\Z""",
                   re.I | re.S)
ATTRIBUTE = re.compile(r"""([^\s=/]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
WORD = re.compile(r"[a-z]+")
SILENT = {"script", "style", "title", "noscript", "template", "textarea", "select", "button", "svg", "iframe"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header",
          "hr", "html", "label", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table",
          "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
CLOSED_BY_ITSELF = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                    "td": {"td", "th"}, "th": {"td", "th"}}
BREAKS = {"br", "hr", "wbr", "img", "input"}
PLAIN = {"body", "center", "div", "td"}
"""Elements that may hold anything."""
PARAGRAPHS = {"blockquote", "dd", "dl", "dt", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ol", "p", "pre", "ul"}
SMOOTHING = 0.05


@dataclass
class Node:
    """A block element, or a stretch of text if ``tag`` is empty."""

    tag: str
    parent: int
    looks: list[str] = field(default_factory=list)
    holds: list[str] = field(default_factory=list)
    text: list[str] = field(default_factory=list)
    linked: int = 0
    main: bool = False


def read_page(html: str) -> list[Node]:
    """The nodes of a page in page order, parents first; tolerant of unclosed and stray tags."""
    nodes, stack, end, link, run = [Node("html", -1)], [0], 0, 0, None
    opened: Counter[str] = Counter()

    def add(piece: str) -> None:
        nonlocal run
        if not piece or (run is None and piece.isspace()):
            return
        if run is None:
            run = Node("", stack[-1], main=nodes[stack[-1]].main)
            nodes.append(run)
        run.text.append(piece)
        run.linked += len(piece) * bool(link)

    while found := TOKEN.search(html, end):
        add(unescape(html[end:found.start()]))
        end, closing, tag = found.end(), found[1], (found[2] or "").lower()
        if tag == "a":
            link = not closing
        elif tag in BREAKS:
            add(" ")
        if tag in SILENT and not closing:
            after = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, end)
            end = after.end() if after else len(html)
        elif tag in BLOCKS:
            run = None
            if closing:
                # A tag that closes nothing is passed over at once, however many boxes are open.
                while opened[tag]:
                    last = nodes[stack.pop()].tag
                    opened[last] -= 1
                    if last == tag:
                        break
                continue
            ends = CLOSED_BY_ITSELF.get(tag, {"p"})
            while len(stack) > 1 and nodes[stack[-1]].tag in ends:
                opened[nodes[stack.pop()].tag] -= 1
            values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(found[3])} if found[3] else {}
            names = WORD.findall(f"{values.get('class', '')} {values.get('id', '')} {values.get('role', '')}".lower())
            main = values["main"] == "1" if values.get("main") in ("0", "1") else nodes[stack[-1]].main
            nodes.append(Node(tag, stack[-1], [f"<{tag}>", *set(names)], main=main))
            if tag != "hr":
                stack.append(len(nodes) - 1)
                opened[tag] += 1
    add(unescape(html[end:]))
    holder, long, size, linked = ([0] * len(nodes) for _ in range(4))
    children = Counter(node.parent for node in nodes)
    for i, node in enumerate(nodes[1:], 1):
        # A box around a single text is a paragraph by another name.
        holder[i] = i if node.tag in BLOCKS - PARAGRAPHS and children[i] > 1 else holder[node.parent]
        if not node.tag:
            text = " ".join("".join(node.text).split())
            node.looks = [f"long {len(text.split()) >= 12}", f"links {2 * node.linked > len(text)}"]
            node.text = [text]
            size[holder[i]] += len(text)
            linked[holder[i]] += node.linked
            long[holder[i]] += len(text.split()) >= 12 and 2 * node.linked <= len(text)
    for i, node in enumerate(nodes):
        if node.tag in PLAIN and size[i]:
            node.holds = [f"holds {min(long[i], 3)} long", f"holds links {2 * linked[i] > size[i]}"]
    return nodes


@dataclass
class Model:
    """Log chances of a state given the parent's, and of looks given the state."""

    passed: list[list[float]]
    looks: dict[str, tuple[float, float]]

    def known(self, node: Node) -> list[str]:
        """The looks of a node that say something; what it holds counts only if its classes are unknown."""
        looks = [x for x in node.looks if x in self.looks]
        return looks if len(looks) > 1 else looks + [x for x in node.holds if x in self.looks]

    def chances(self, nodes: list[Node]) -> list[float]:
        """The chance of each node to belong to the main text."""
        odds = [sum(self.looks[x][1] - self.looks[x][0] for x in self.known(n)) for n in nodes]
        up, (off, on) = odds[:], self.passed
        # Upward: what a node's subtree says about its parent, as log odds.
        sent = [0.0] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            sent[i] = _add(on[0], on[1] + up[i]) - _add(off[0], off[1] + up[i])
            up[nodes[i].parent] += sent[i]
        # Downward: the same from the rest of the page, which gives the marginals.
        total = up[:]
        for i in range(1, len(nodes)):
            rest = total[nodes[i].parent] - sent[i]
            total[i] = up[i] + _add(off[1], on[1] + rest) - _add(off[0], on[0] + rest)
        return [1 / (1 + exp(-max(-500.0, min(500.0, x)))) for x in total]


def _add(a: float, b: float) -> float:
    """log(exp(a) + exp(b))."""
    high, low = (a, b) if a > b else (b, a)
    return high + log(1 + exp(low - high)) if low > high - 40 else high


def train(pages: Iterable[str] = PAGES) -> Model:
    """A model from pages whose main text is marked; see ``labelled_pages``."""
    passed, seen, states = Counter(), defaultdict(lambda: [SMOOTHING, SMOOTHING]), [1.0, 1.0]
    for nodes in map(read_page, pages):
        for node in nodes[1:]:
            passed[nodes[node.parent].main, node.main] += 1
            states[node.main] += 1
            for look in node.looks if len(node.looks) > 1 else node.looks + node.holds:
                seen[look][node.main] += 1
    rates = [[(passed[a, b] + SMOOTHING) / (passed[a, False] + passed[a, True] + 2 * SMOOTHING) for b in (False, True)]
             for a in (False, True)]
    return Model([[log(x) for x in row] for row in rates],
                 {look: (log(n[0] / states[0]), log(n[1] / states[1])) for look, n in seen.items()})


def main_text(html: str | None, model: Model) -> str:
    """The blocks of a page's main text, one per line."""
    nodes = read_page(html or "")
    return "\n".join(n.text[0] for n, p in zip(nodes, model.chances(nodes)) if not n.tag and n.text[0] and p > 0.5)


def extract_main_text(pages: DataFrame, html_col: str = "html", model: Model | None = None) -> DataFrame:
    """``pages`` without ``html_col`` but with ``text`` and ``n_chars``, the main text and its length.

    Null and empty pages, and pages without a main text, give an empty text.  Every row
    stays.  Input columns named like the two new ones are replaced.
    """
    model = model or train()
    rest = without(pages, [html_col, "text", "n_chars"])

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(x.as_py(), model) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string()),
                                              pa.array([len(x) for x in found], pa.int64())], ["row", "text", "n_chars"])

    rows = pages.select(F.struct(*[F.col(quoted(c)) for c in rest]).alias("row"), F.col(quoted(html_col)).alias("html"))
    schema = T.StructType().add("row", rows.schema["row"].dataType).add("text", "string").add("n_chars", "long")
    return rows.mapInArrow(texts, schema).select(*[F.col("row")[c].alias(c) for c in rest], "text", "n_chars")
