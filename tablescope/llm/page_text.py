"""Main text of web pages by boosted trees over the blocks of the document tree.

Every block element is a node with features of its tag, attribute words, depth,
siblings, and the text and link density of its subtree. The trees give each
node the odds of lying in the article. A page is then decoded as a whole: on
the way from the root down, a path may enter the article once and leave it
once, so no block contradicts its ancestors.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.llm.boosted_trees import BoostedTrees
from tablescope.llm.page_layouts import MARK, labelled_pages

#: Elements that HTML lays out as blocks of their own.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table tbody td
    tfoot th thead tr ul""".split())
#: Elements whose start ends an open element of the listed kinds within the nearest of the listed parents.
IMPLIED_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
                "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"})}
#: Elements without text for readers whose content HTML reads as raw text, up to their end tag or the page's end.
RAW = "script|style|noscript|title|textarea|iframe"
#: Other elements without text for readers.
SILENT = frozenset(["template", "select", "svg", "object", "button"])
_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|(<({RAW})(?=[\s/>])[^>]*+>).*?(</\2(?=[\s/>])[^>]*+>|\Z)"
                    r"""|<(/?)([a-z][^\s/>]*+)([^>"']*+(?:(?:"[^"]*"|'[^']*')[^>"']*+)*+)>|<[!?/a-z][^>]*+(?:>|\Z)""",
                    re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_MARK = re.compile(MARK + r"""=["']?([01])""")


def visible_tags(source: str) -> list[tuple[int, int, str, str, str]]:
    """Start, end, ``/`` of an end tag, lower-case name and attributes of the tags between which readers see text.

    Comments and silent elements are entries without a name that span all they
    hold. A silent element that is never closed hides nothing but its tag.
    """
    tags, opened, count, at = [], [], Counter(), 0
    while token := _TOKEN.search(source, at):
        start, at = token.span()
        if token[1] and count["svg"] and (token[1].endswith("/>") or not token[3]):
            at = token.end(1)  # inside svg these elements may close themselves, and end with it
        slash, tag, attributes = token[4] or "", (token[5] or "").lower(), token[6] or ""
        if tag in SILENT:
            if slash and count[tag]:
                name = None
                while name != tag:  # elements left open inside end too
                    name, first, start = opened.pop()
                    count[name] -= 1
                del tags[first:]
            elif not slash and not (tag == "svg" and attributes.endswith("/")):
                opened.append((tag, len(tags), start))
                count[tag] += 1
            tag = ""
        tags.append((start, at, slash, tag, attributes))
    return tags


class Page:
    """The block elements of one page, in page order, and its runs of text."""

    def __init__(self, source: str | None):
        self.parent, self.tag, self.names, self.marks = [-1], ["html"], [[]], [0]
        self.runs: list[tuple[int, str]] = []  # block and its text, white space joined
        self.link_chars = defaultdict(int)
        self.open = Counter()  # open blocks by tag, so that an end tag without a partner costs nothing
        self._read(source or "")

    def _read(self, source: str) -> None:
        node, pieces, links, in_link, at = 0, [], 0, False, 0

        def end_run():
            nonlocal links
            text = " ".join("".join(pieces).split())
            if text:
                self.runs.append((node, text))
                self.link_chars[node] += min(links, len(text))
            pieces.clear()
            links = 0

        for start, end, slash, tag, attributes in visible_tags(source):
            if start > at:
                text = source[at:start]
                text = html.unescape(text) if "&" in text else text
                pieces.append(text)
                links += len(text) * in_link
            at = end
            if tag == "a":
                in_link = not slash
            elif tag == "br":
                pieces.append(" ")
            elif tag not in BLOCKS:
                continue
            else:
                end_run()
                node = self._close(node, {tag}, set()) if slash else self._open(node, tag, attributes)
                in_link = False
        if at < len(source):
            pieces.append(html.unescape(source[at:]))
        end_run()

    def _close(self, node: int, tags: set[str], within: set[str]) -> int:
        """The block that is open after the nearest of ``tags`` ended; unchanged if none is open inside ``within``."""
        if not any(self.open[tag] for tag in tags):
            return node
        up = node
        while up > 0 and self.tag[up] not in within:
            if self.tag[up] in tags:
                return self._leave(node, self.parent[up])
            up = self.parent[up]
        return node

    def _leave(self, node: int, above: int) -> int:
        """End all blocks from ``node`` up to below ``above``."""
        while node != above:
            self.open[self.tag[node]] -= 1
            node = self.parent[node]
        return above

    def _open(self, node: int, tag: str, attributes: str) -> int:
        if self.tag[node] == "p":  # any block ends a paragraph
            node = self._leave(node, self.parent[node])
        if tag in IMPLIED_ENDS:
            node = self._close(node, *IMPLIED_ENDS[tag])
        if tag in ("html", "hr"):
            return node
        self.open[tag] += 1
        self.parent.append(node)
        self.tag.append(tag)
        names = " ".join(_NAMES.findall(attributes)) if attributes else ""
        self.names.append(re.findall(r"[a-z]{2,}", names.lower()))
        mark = _MARK.search(attributes) if MARK in attributes else None
        self.marks.append(int(mark[1]) if mark else self.marks[node])
        return len(self.parent) - 1


class MainTextModel:
    """Log-odds of tags and attribute words, and the trees over the node features."""

    def __init__(self, pages: list[str]):
        parsed = [Page(source) for source in pages]
        labels = np.concatenate([page.marks for page in parsed])
        seen = {kind: (Counter(), Counter()) for kind in ("tag", "name")}
        for page in parsed:
            for tag, names, mark, up in zip(page.tag, page.names, page.marks, page.parent):
                seen["tag"][mark][tag] += 1
                if up >= 0 and (mark != page.marks[up] or names):
                    seen["name"][mark].update(set(names))
        self.odds = {kind: {word: math.log((one[word] + 0.5) / (zero[word] + 0.5)) for word in {*zero, *one}
                            if zero[word] + one[word] >= 8} for kind, (zero, one) in seen.items()}
        self.trees = BoostedTrees().fit(self.features(parsed), labels)

    def features(self, pages: list[Page]) -> np.ndarray:
        """One row per node of all pages."""
        return np.concatenate([self._features(page) for page in pages])

    def _features(self, page: Page) -> np.ndarray:
        n = len(page.tag)
        parent = page.parent
        tag_odds, name_odds = self.odds["tag"], self.odds["name"]
        chars, links, runs, blocks = [0] * n, [0] * n, [0] * n, [1] * n
        for node, text in page.runs:
            chars[node] += len(text)
            runs[node] += 1
        for node, count in page.link_chars.items():
            links[node] = count
        own = list(chars)
        children, alike = [0] * n, Counter()
        for node in range(n - 1, 0, -1):
            up = parent[node]
            chars[up] += chars[node]
            links[up] += links[node]
            runs[up] += runs[node]
            blocks[up] += blocks[node]
            children[up] += 1
            alike[up, page.tag[node]] += 1
        rows, depth, lowest, highest = [], [0] * n, [0.0] * n, [0.0] * n
        total = max(1, chars[0])
        for node, tag in enumerate(page.tag):
            up = max(0, parent[node])
            odds = [name_odds.get(name, 0.0) for name in page.names[node]] or [0.0]
            by_tag = tag_odds.get(tag, 0.0)
            low, high = min(odds), max(odds)
            depth[node] = depth[up] + 1
            lowest[node] = min(lowest[up], low, by_tag)
            highest[node] = max(highest[up], high, by_tag)
            rows.append((by_tag, low, high, lowest[up], highest[up], tag_odds.get(page.tag[up], 0.0), depth[node],
                         math.log1p(chars[node]), math.log1p(own[node]), links[node] / max(1, chars[node]),
                         chars[node] / blocks[node], chars[node] / max(1, runs[node]), chars[node] / total, node / n,
                         children[up], alike[up, tag] / max(1, children[up]), chars[node] / max(1, chars[up]),
                         children[node]))
        return np.array(rows)

    def extract(self, sources) -> list[str]:
        """Main text of every page; its blocks are joined by an empty line."""
        pages = [Page(source) for source in sources]
        if not pages:
            return []
        odds, texts, at = self.trees.logit(self.features(pages)).tolist(), [], 0
        for page in pages:
            inside = decode(page.parent, odds[at:at + len(page.tag)])
            at += len(page.tag)
            texts.append("\n\n".join(text for node, text in page.runs if inside[node]))
        return texts


def decode(parent: list[int], odds: list[float]) -> list[bool]:
    """The likeliest choice of article nodes in which a path enters the article at most once and leaves it at most once."""
    n = len(parent)
    before, within, after = [0.0] * n, [0.0] * n, [0.0] * n
    for node in range(n - 1, -1, -1):
        within[node] += odds[node]  # against the odds of 0 for a node outside
        if node:
            up = parent[node]
            before[up] += max(before[node], within[node])
            within[up] += max(within[node], after[node])
            after[up] += after[node]
    state = [0] * n
    for node in range(n):
        above = state[parent[node]] if node else 0
        if above == 0:
            state[node] = int(within[node] > before[node])
        else:
            state[node] = 1 if above == 1 and within[node] >= after[node] else 2
    return [s == 1 for s in state]


def extract_main_text(pages: DataFrame, training_pages: int = 1500) -> DataFrame:
    """Add ``text``, the main text of the whole ``html`` of every row, and ``n_chars``, its code points.

    Character references are decoded, white space inside a block is one space,
    and blocks follow each other in page order, separated by two line breaks.
    Null html and pages without an article give an empty text.
    """
    model = pages.sparkSession.sparkContext.broadcast(MainTextModel(labelled_pages(training_pages)))

    @F.pandas_udf("string")
    def main_text(sources: pd.Series) -> pd.Series:
        parts = [model.value.extract(sources[i:i + 256]) for i in range(0, len(sources), 256)]
        return pd.Series([text for part in parts for text in part], dtype=object)

    return pages.withColumn("text", main_text("html")).withColumn("n_chars", F.length("text").cast("long"))
