"""Main text of web pages by a tree-structured graphical model.

A page becomes a tree of its block elements, with one leaf for each block of text.
Every node is content or not.  Its tag, names and text give each node a potential,
and each parent and child share one, as content tends to hold content.  One pass
of sum-product messages up the tree and one down give every node's exact
probability of being content, which takes its whole page into account.  The
weights maximise the likelihood of labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurecast.llm.page_layouts import CONTENT, labelled_pages
from featurecast.llm.words import slices

#: Elements that flow within a line of text.  All others separate blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that stand for the page itself, whether they are written or not.
PAGE = frozenset(("html", "body"))
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as part of a page.
HIDDEN = frozenset("canvas iframe math noscript object script select style svg template textarea title".split())
#: Elements that structure a text.  Other block elements divide a page into sections.
FLOW = frozenset("blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td tfoot th thead tr ul".split())
SECTION, STRUCTURE, TEXT = range(3)
#: Elements that end when one of their kind begins, and the element that bounds this.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
}
SENTENCE_ENDS = tuple(".!?…。！？:;\"'”»")
STEPS = 120
RATE = 0.1
PENALTY = 1e-3
#: Feature occurrences in the labelled pages below which a feature is left out.
LEAST_COUNT = 3
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class PageTree(HTMLParser):
    """Nodes of one page in page order: parent, features, text (None for elements) and label."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.kinds, self.features, self.texts, self.labels = [-1], [SECTION], [["tag body"]], [None], [False]
        self.open: list[tuple[str, int]] = [("", 0)]
        self.counts: Counter = Counter()
        self.hidden = self.anchors = self.linked = 0
        self.parts: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Make a leaf of the text since the last block boundary, if there is any."""
        words = "".join(self.parts).split()
        if words:
            text = " ".join(words)
            tag, parent = self.open[-1]
            links = "none" if not self.linked else "most" if 2 * self.linked > len(text) else "some"
            length = min(len(words).bit_length(), 6)
            features = ["text", f"in {tag}", f"words {length}", f"links {links}", f"words {length} links {links}"]
            features += ["sentence"] * text.endswith(SENTENCE_ENDS) + ["copyright"] * ("©" in text)
            self._add(parent, TEXT, features, text, self.labels[parent])
        self.parts.clear()
        self.linked = 0

    def _add(self, parent: int, kind: int, features: list[str], text: str | None, label: bool) -> None:
        self.parents.append(parent)
        self.kinds.append(kind)
        self.features.append(features)
        self.texts.append(text)
        self.labels.append(label)

    def _leave(self, depth: int) -> None:
        """Close all elements from ``depth`` on."""
        self.end_block()
        for tag, _ in self.open[depth:]:
            self.counts[tag] -= 1
        del self.open[depth:]

    def _end(self, tags: set[str], bounds: set[str]) -> None:
        """Close the innermost of ``tags`` unless one of ``bounds`` is opened inside it."""
        if any(self.counts[tag] for tag in tags):
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth][0] in tags:
                    return self._leave(depth)
                if self.open[depth][0] in bounds:
                    return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in HIDDEN:
            self.hidden += 1
        elif tag == "a":
            self.anchors += 1
        elif tag == "br":
            self.parts.append(" ")
        if tag in INLINE or tag in HIDDEN:
            return
        self.end_block()
        if tag in VOID:
            return
        if self.open[-1][0] == "p":
            self._leave(len(self.open) - 1)
        if tag in ENDED_BY:
            self._end(*ENDED_BY[tag])
        found = {name: value or "" for name, value in attrs}
        parent = self.open[-1][1]
        label = found["data-label"] == CONTENT if "data-label" in found else self.labels[parent]
        if tag in PAGE:
            self.labels[0] = label
            return
        names = " ".join(found.get(name, "") for name in ("class", "id", "role"))
        words = {f"name {word.lower()}" for word in _NAME_WORDS.findall(names)}
        self._add(parent, STRUCTURE if tag in FLOW else SECTION, [f"tag {tag}", *sorted(words)], None, label)
        self.open.append((tag, len(self.parents) - 1))
        self.counts[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # HTML ignores the slash, except that void elements have no end

    def handle_endtag(self, tag: str) -> None:
        if tag in HIDDEN:
            self.hidden = max(0, self.hidden - 1)
        elif tag == "a":
            self.anchors = max(0, self.anchors - 1)
        elif tag not in INLINE and tag not in PAGE:
            self.end_block()
            self._end({tag}, set())

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.anchors:
                self.linked += len(data.strip())


class Forest:
    """Trees of several pages as arrays, for passing messages level by level."""

    def __init__(self, trees: list[PageTree], numbers: dict[str, int]):
        sizes = np.array([len(tree.parents) for tree in trees])
        first = np.repeat(np.cumsum(sizes) - sizes, sizes)
        own = np.concatenate([tree.parents for tree in trees])
        self.parents = np.where(own < 0, -1, own + first)
        depths = [0] * len(own)
        for node, parent in enumerate(self.parents.tolist()):
            if parent >= 0:
                depths[node] = depths[parent] + 1
        order = np.argsort(depths, kind="stable")
        self.levels = np.split(order, np.cumsum(np.bincount(depths))[:-1])[1:]
        self.kinds = np.array([kind for tree in trees for kind in tree.kinds])
        known = [[numbers[f] for f in features if f in numbers] for tree in trees for features in tree.features]
        self.nodes = np.repeat(np.arange(len(own)), [len(row) for row in known])
        self.features = np.array([number for row in known for number in row], np.int64)


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    return np.logaddexp.reduce(values, axis=axis)


class ContentModel:
    """Feature weights, and potentials of parent (row) and child (column) for each kind of child."""

    def __init__(self, numbers: dict[str, int]):
        self.numbers = numbers
        self.weights = np.zeros(len(numbers))
        self.links = np.zeros((3, 2, 2))

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Probability of content for each node, and expected link counts, by sum-product."""
        size = len(forest.parents)
        below = np.zeros((size, 2))  # own potential plus the messages from the children
        below[:, 1] = np.bincount(forest.nodes, self.weights[forest.features], size)
        to_parent = np.zeros((size, 2))
        for level in reversed(forest.levels):
            links = self.links[forest.kinds[level]]
            to_parent[level] = _log_sum(below[level][:, None, :] + links, 2)
            for state in (0, 1):
                below[:, state] += np.bincount(forest.parents[level], to_parent[level, state], size)
        belief, expected = below.copy(), np.zeros((3, 2, 2))
        for level in forest.levels:
            kind = forest.kinds[level]
            rest = belief[forest.parents[level]] - to_parent[level]  # what the parent knows without this child
            both = rest[:, :, None] + self.links[kind]
            belief[level] = below[level] + _log_sum(both, 1)
            pairs = np.exp(both + below[level][:, None, :] - _log_sum(belief[level], 1)[:, None, None])
            for k in (SECTION, STRUCTURE, TEXT):
                expected[k] += pairs[kind == k].sum(axis=0)
        return np.exp(belief[:, 1] - _log_sum(belief, 1)), expected

    def main_texts(self, pages: list[str | None]) -> list[str]:
        """The blocks of each page that are more likely content than not, joined by spaces."""
        trees = [PageTree(html or "") for html in pages]
        content = self.marginals(Forest(trees, self.numbers))[0] > 0.5
        texts, first = [], 0
        for tree in trees:
            chosen = content[first : first + len(tree.texts)]
            texts.append(" ".join([text for text, keep in zip(tree.texts, chosen) if keep and text is not None]))
            first += len(tree.texts)
        return texts


def fit_content_model(pages: Iterable[str] | None = None, steps: int = STEPS) -> ContentModel:
    """Learn from pages whose elements carry ``data-label="content"`` or another label.

    A label holds for all that is inside the element, down to the next label.
    Without ``pages``, those of :func:`labelled_pages` serve.
    """
    trees = [PageTree(html) for html in (labelled_pages() if pages is None else pages)]
    counts = Counter(feature for tree in trees for features in tree.features for feature in features)
    names = sorted(name for name, count in counts.items() if count >= LEAST_COUNT)
    model = ContentModel({name: number for number, name in enumerate(names)})
    forest = Forest(trees, model.numbers)
    labels = np.concatenate([tree.labels for tree in trees]).astype(int)
    given = np.zeros((3, 2, 2))
    inner = np.concatenate(forest.levels)
    np.add.at(given, (forest.kinds[inner], labels[forest.parents[inner]], labels[inner]), 1)
    slopes = [np.zeros_like(model.weights), np.zeros_like(model.links)]
    for _ in range(steps):  # gradient ascent with a step size for each weight
        found, expected = model.marginals(forest)
        by_feature = np.bincount(forest.features, (labels - found)[forest.nodes], len(names))
        for weights, slope, squares in ((model.weights, by_feature, slopes[0]), (model.links, given - expected, slopes[1])):
            slope = slope / len(trees) - PENALTY * weights
            squares += slope**2
            weights += RATE * 5 * slope / np.sqrt(squares + 1e-12)
    return model


def extract_main_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """The article of every page: ``page_id, url, text, n_chars``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    White space inside a block counts as one space, and blocks are joined by one.
    NULL or empty pages, and pages without an article, give an empty text.
    """
    schema = "page_id long, url string, text string"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch, "html"):
                texts = pa.array(model.main_texts(some["html"].to_pylist()), pa.string())
                yield pa.RecordBatch.from_arrays([some["page_id"], some["url"], texts], names=["page_id", "url", "text"])

    columns = [F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")]
    return pages.select(*columns).mapInArrow(run, schema).withColumn("n_chars", F.length("text").cast("long"))
