"""Extract the main text of web pages with a graphical model over their elements.

Each element of a page is content or not.  What is seen of it (its tag, the
words of its class, id and role, how long and how linked its text is) speaks
for one or the other, and an element mostly takes after its parent.  Both are
potentials on the page's element tree.  Messages passed from the leaves up and
from the root down give every element's probability of being content.

The potentials are counted on labelled pages: those whose author marked the
main text with an ``article`` or ``main`` element.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import column_of, map_batches, prepare_workers, with_column

#: Labelled pages that the model is fitted on, at most.
LABELLED_PAGES = 2000

VOID = set("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that never hold text for readers.
SILENT = set("button head iframe noscript object option script select style svg template textarea title".split())
#: An opening tag on the left ends an open element on the right.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Words in tags, classes, ids and roles that name the parts around a main text.
AROUND = set(
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs button comment comments consent cookie cookies"
    " discussion dialog disqus footer form gdpr header masthead menu menubar modal nav navbar navigation newsletter notice"
    " pager pagination popup promo promoted recommended related replies reply respond search share sharing sidebar signup"
    " social sponsor sponsored subscribe toolbar widget".split()
)
#: Names that start or end like this tell of a state (has-sidebar, comments-open), and longer ones are titles.
STATES = set("has no not with without is show hide hidden open closed on off enabled disabled".split())
NAME_WORDS = 3
#: Words that name the main text.
MAIN = set("article content entry main post story".split())
#: The most that one sign other than these names can say (in log-odds).
LIMIT = 1.0
#: The least that children together can say of their parent, as a ratio of content to other: no more than one sign.
LEAST = math.exp(-LIMIT)


@dataclass
class Page:
    """Elements in page order (parents first) and pieces of text as (element, block, text)."""

    parents: list[int] = field(default_factory=list)
    tags: list[str] = field(default_factory=list)
    names: list[set[str]] = field(default_factory=list)
    around: list[bool] = field(default_factory=list)
    pieces: list[tuple[int, int, str]] = field(default_factory=list)


def is_around(tag: str, names: list[str], in_main: bool) -> bool:
    """Whether an element's tag, or a name of its own, says that it is a part around a main text.

    No name says so of the page as a whole or of a ``main`` element.  Of an
    ``article``, which may also hold a comment, only the first word of a name can.
    A header within an article or main text belongs to it.
    """
    if tag in ("html", "body", "main"):
        return False
    if tag in AROUND and not (tag == "header" and in_main):
        return True
    for name in names:
        words = [w for w in re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())]
        if words and len(words) <= NAME_WORDS and not {words[0], words[-1]} & STATES and AROUND & set(words[:1] if tag == "article" else words):
            return True
    return False


class _Reader(HTMLParser):
    """Builds a :class:`Page`; forgives tags that are left open or never opened."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.page, self.open, self.block = Page(), [], 0
        self.open_tags: Counter = Counter()
        self.open_blocks: list[int] = []  # places in ``open``
        self._enter("", [])

    def _enter(self, tag, attributes):
        page = self.page
        words = " ".join(v or "" for k, v in attributes if k in ("class", "id", "role", "itemprop"))
        page.parents.append(self.open[-1] if self.open else -1)
        page.tags.append(tag)
        page.names.append(set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", words).lower())))
        page.around.append(is_around(tag, words.split(), self.open_tags["article"] + self.open_tags["main"] > 0))
        self.open.append(len(page.tags) - 1)
        self.open_tags[tag] += 1
        if tag in BLOCKS:
            self.open_blocks.append(len(self.open) - 1)

    def _leave(self, tags):
        """End the innermost open element of these tags, and all within it."""
        if any(self.open_tags[tag] for tag in tags):
            tag = None
            while tag not in tags:
                tag = self.page.tags[self.open.pop()]
                self.open_tags[tag] -= 1
            while self.open_blocks and self.open_blocks[-1] >= len(self.open):
                self.open_blocks.pop()

    def handle_starttag(self, tag, attributes):
        if tag in BLOCKS:
            self.block += 1
            inner = self.page.tags[self.open[self.open_blocks[-1]]] if self.open_blocks else ""
            if inner == "p" or inner in ENDS.get(tag, ()):
                self._leave({inner})
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            return
        self._enter(tag, attributes)

    def handle_startendtag(self, tag, attributes):
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.block += 1
        self._leave({tag})

    def handle_data(self, data):
        self.page.pieces.append((self.open[-1], self.block, data))


def read_page(html: str | None) -> Page:
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    return reader.page


def signs(page: Page) -> list[list[str]]:
    """What is seen of each element: its tag, its names, and the shape of its own and inner text."""
    letters, linked = [0] * len(page.tags), [0] * len(page.tags)
    for node, _, text in page.pieces:
        letters[node] += len(text.strip())
    for node in range(len(page.tags) - 1, 0, -1):
        if page.tags[node] == "a":
            linked[node] = letters[node]
        letters[page.parents[node]] += letters[node]
        linked[page.parents[node]] += linked[node]
    seen = []
    for node, tag in enumerate(page.tags):
        links = "links" if 2 * linked[node] > letters[node] else "prose"
        seen.append([f"tag {tag}", f"{links} {min(letters[node], 1000).bit_length() // 2}", *[f"name {n}" for n in sorted(page.names[node])]])
    return seen


def marked_content(page: Page) -> list[int] | None:
    """Labels that the page's author gave: 1 inside ``article`` or ``main`` but not
    inside a part named as something else; None if nothing is marked."""
    if not {"article", "main"} & set(page.tags):
        return None
    labels = [0] * len(page.tags)
    for node in range(1, len(page.tags)):
        labels[node] = int(not page.around[node] and (page.tags[node] in ("article", "main") or labels[page.parents[node]]))
    return labels


def parts(page: Page) -> tuple[list[bool], list[bool]]:
    """Which elements are named as something around a main text, and which as one."""
    return page.around, [bool((names | {tag}) & MAIN) for names, tag in zip(page.names, page.tags)]


@dataclass
class Model:
    """Log-odds of content per sign, and the probability of content for a child,
    by its parent's label and by whether the child is named as a main text."""

    weights: dict[str, float]
    below: dict[tuple[int, bool], float]

    def content(self, page: Page) -> list[float]:
        """Each element's probability of being content, by messages along the tree.

        Elements named as something else are known not to be content.  They
        stand in main texts and outside alike, so they say nothing about their
        parents.

        Lists and links are mostly menus on a page, but within a main text they
        belong to it.  Signs therefore speak against an element only where its
        parent is not content, and children together speak against their parent
        no more than one sign: the items of a long list would outvote the text
        around them.
        """
        around, main = parts(page)
        own = [math.exp(sum(self.weights.get(s, 0.0) for s in found)) for found in signs(page)]
        children = [1.0] * len(own)  # what an element's children say together, as a ratio of content to other
        to_parent = [1.0] * len(own)
        for node in range(len(own) - 1, 0, -1):
            if around[node]:
                continue
            other, same = self.below[0, main[node]], self.below[1, main[node]]
            up = own[node] * max(LEAST, children[node])
            to_parent[node] = (1 - same + same * up) / (1 - other + other * up)
            children[page.parents[node]] = min(1e30, children[page.parents[node]] * to_parent[node])
        belief = [own[0] * max(LEAST, children[0])] * len(own)
        for node in range(1, len(own)):
            parent = page.parents[node]
            rest = max(LEAST, children[parent] / to_parent[node])  # without what this element said itself
            above = belief[parent] / max(LEAST, children[parent]) * rest
            other, same = self.below[0, main[node]], self.below[1, main[node]]
            ratio = (other * own[node] + same * max(1.0, own[node]) * above) / (1 - other + (1 - same) * above)
            belief[node] = 0.0 if around[node] else min(1e30, ratio * max(LEAST, children[node]))
        return [b / (1 + b) for b in belief]

    def text(self, html: str | None) -> str:
        """The page's main text: blocks in page order, two line feeds apart."""
        page = read_page(html)
        content = self.content(page)
        silent = [False] * len(page.tags)
        for node in range(1, len(page.tags)):
            silent[node] = page.tags[node] in SILENT or silent[page.parents[node]]
        blocks: dict[int, list[str]] = {}
        for node, block, text in page.pieces:
            if content[node] > 0.5 and not silent[node]:
                blocks.setdefault(block, []).append(text)
        return "\n\n".join(filter(None, (" ".join("".join(parts).split()) for parts in blocks.values())))


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter = Counter()
    for batch in batches:
        for html in batch["html"]:
            page = read_page(html)
            labels = marked_content(page)
            if labels is None:
                continue
            main = parts(page)[1]
            for node, found in enumerate(signs(page)):
                counts.update((labels[node], sign) for sign in found)
                if node:
                    counts[labels[node], f"below {labels[page.parents[node]]} {main[node]}"] += 1
    yield pd.DataFrame([(label, sign, n) for (label, sign), n in counts.items()], columns=["label", "sign", "n"])


def fit(pages: DataFrame, most: int = LABELLED_PAGES) -> Model:
    """Count the potentials on up to ``most`` pages that mark their main text.

    Without any such page the names of page parts and a prior on how labels
    pass from parent to child are left.
    """
    prepare_workers(pages.sparkSession)
    marked = pages.where(F.col("html").rlike(r"(?i)<(article|main)\b")).select("html").limit(most)
    counted = marked.mapInPandas(_count, "label int, sign string, n long").groupBy("label", "sign").agg(F.sum("n").alias("n"))
    counts = Counter({(r["label"], r["sign"]): float(r["n"]) for r in counted.collect()})
    below = {}
    for (parent, main), guess in {(0, False): 0.01, (0, True): 0.9, (1, False): 0.99, (1, True): 0.99}.items():
        yes, no = (counts.pop((label, f"below {parent} {main}"), 0.0) for label in (1, 0))
        below[parent, main] = min(0.99, max(0.001, (yes + 20 * guess) / (yes + no + 20)))
    totals = [1 + sum(n for (label, sign), n in counts.items() if label == k and sign.startswith("tag ")) for k in (0, 1)]
    weights = {}
    for sign in {sign for _, sign in counts}:
        odds = math.log((counts[1, sign] + 0.5) / totals[1]) - math.log((counts[0, sign] + 0.5) / totals[0])
        weights[sign] = max(-LIMIT, min(LIMIT, odds))
    return Model(weights, below)


def extracted(pages: DataFrame, model: Model) -> DataFrame:
    """Add ``text``, the main text of each whole page; null and empty pages have an empty one."""
    schema = pages.drop("text").withColumn("text", F.lit("")).schema

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html = column_of(batch, "html")
            yield with_column(batch, "text", pa.array([model.text(page.as_py()) for page in html], pa.string()))

    return map_batches(pages, extract, schema)
