"""Main text of HTML pages by inference on the page's element tree.

Every block element, and every inline element with a class or id, is a node that is either
content or not. A node's own features (its tag, its class and id words, how much of its text
is link text, how long its text is) speak for one or the other, and a child tends to be what
its parent is. Sum-product message passing, once up and once down the tree, combines all
this into each node's marginal. The potentials are counted on pages that mark their article
with <article> or <main>, and apply to pages that don't.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import utf8

# HTML elements without an end tag, elements whose content isn't markup, and inline elements.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("iframe noembed noframes script style template textarea title".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt "
             "ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that a new element of the same row closes, up to an enclosing element of the second set.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
          "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
# Tags and class or id words that name a part of the page outright.
CONTENT_TAGS = {"article", "main"}
OTHER_TAGS = set("aside button dialog footer form head header label menu nav noscript select".split())
CONTENT_WORDS = set("article content entry main post story".split())
OTHER_WORDS = set("ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments "
                  "consent cookie cookies disqus footer form header login menu nav navbar navigation newsletter "
                  "notice popup promo promoted related reply replies share sharing sidebar signup social sponsor "
                  "sponsored subscribe toolbar widget".split())
# Log-odds of an outright name, the largest sum of all other features, and the least
# probability that a child differs from its parent.
NAMED, LEARNED, SWITCH = 9.0, 2.0, 0.01
TRAINING_PAGES = 3000

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|[^<]+|<",
                    re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORDS = re.compile(r"[a-z]+")
_REFERENCE = re.compile(r"&#?\w+;?")


class Page:
    """The nodes of a page (each after its parent) and its texts in page order."""

    def __init__(self, html: str):
        self.parents, self.tags, self.names = [-1], [""], [()]
        self.lengths, self.linked = [0], [0]
        self.texts: list[tuple[int, str]] = []  # node and text; node -1 ends a block
        self._read(html)

    def _read(self, html: str) -> None:
        stack: list[tuple[str, int]] = [("", 0)]
        opened, at, size = Counter(), 0, len(html)
        texts = self.texts
        while at < size:
            token = _TOKEN.match(html, at)
            at = token.end()
            tag = token[2]
            if tag is None:
                text = token[0]
                if text[0] != "<" or text == "<":
                    node, length = stack[-1][1], len(text)
                    texts.append((node, text))
                    self.lengths[node] += length
                    if opened["a"]:
                        self.linked[node] += length
                continue
            tag = tag.lower()
            if tag not in INLINE:
                texts.append((-1, ""))
            elif tag == "br":
                texts.append((stack[-1][1], " "))
            if token[1]:
                self._close(stack, opened, {tag}, ())
                continue
            if tag in RAW:
                end = re.compile(f"</{re.escape(tag)}", re.I).search(html, at)
                at = end.start() if end else size
                if not end:
                    continue
            elif tag in VOID:
                continue
            if tag not in INLINE:
                self._close(stack, opened, {"p"}, ("table", "button", "object"))
            if tag in CLOSES:
                self._close(stack, opened, *CLOSES[tag])
            names = ()
            if token[3] and (found := _NAMES.findall(token[3])):
                names = tuple(dict.fromkeys(_WORDS.findall(" ".join(map("".join, found)).lower())))
            node = stack[-1][1]
            if names or tag not in INLINE:
                self.parents.append(node)
                self.tags.append(tag)
                self.names.append(names)
                self.lengths.append(0)
                self.linked.append(0)
                node = len(self.parents) - 1
            stack.append((tag, node))
            opened[tag] += 1

    @staticmethod
    def _close(stack: list, opened: Counter, tags: set, limits) -> None:
        """Close the innermost open element of ``tags``, unless one of ``limits`` is inside it."""
        if not any(opened[t] for t in tags):
            return
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in tags:
                for tag, _ in stack[depth:]:
                    opened[tag] -= 1
                del stack[depth:]
                return
            if stack[depth][0] in limits:
                return

    def features(self, node: int) -> list[str]:
        length = self.lengths[node]
        links = 0 if not length else 1 + (4 * self.linked[node]) // length
        return [f"tag {self.tags[node]}", f"length {length.bit_length()}", f"links {links}",
                *[f"name {name}" for name in self.names[node]]]

    def named(self, node: int) -> float:
        """Log-odds from tags and words that name the part outright."""
        tag, names = self.tags[node], self.names[node]
        if tag in OTHER_TAGS or tag in RAW or not OTHER_WORDS.isdisjoint(names):
            return -NAMED
        return NAMED if tag in CONTENT_TAGS or not CONTENT_WORDS.isdisjoint(names) else 0.0

    def labels(self) -> list[bool] | None:
        """Which nodes are content on a page that marks its article; None for other pages."""
        if CONTENT_TAGS.isdisjoint(self.tags):
            return None
        inside = [False]
        for node in range(1, len(self.parents)):
            named = self.named(node)
            inside.append(self.tags[node] in CONTENT_TAGS or (inside[self.parents[node]] and named >= 0))
        return inside


class ContentModel:
    """Feature weights and parent-child potentials."""

    def __init__(self, counts: dict[tuple[str, bool], int]):
        total = {c: 1 + sum(n for (f, on), n in counts.items() if on == c and f.startswith("tag ")) for c in (True, False)}
        self.weights = {f: log((counts.get((f, True), 0) + 1) / (total[True] + 2))
                        - log((counts.get((f, False), 0) + 1) / (total[False] + 2))
                        for f in {f for f, _ in counts} if not f.startswith("child ")}

        def switch(parent: str, to: bool) -> float:
            there, all_ = counts.get((parent, to), 0) + 1, sum(counts.get((parent, c), 0) for c in (True, False)) + 2
            return min(0.5, max(SWITCH, there / all_))

        self.leave, self.enter = switch("child of content", False), switch("child of other", True)

    def marginals(self, page: Page) -> list[float]:
        """Log-odds of each node being content, given the whole page."""
        stay, leave, enter, out = 1 - self.leave, self.leave, self.enter, 1 - self.enter
        weights, parents = self.weights, page.parents
        belief = [page.named(n) + max(-LEARNED, min(LEARNED, sum(weights.get(f, 0.0) for f in page.features(n))))
                  for n in range(len(parents))]
        up = [0.0] * len(parents)
        for n in range(len(parents) - 1, 0, -1):
            odds = exp(max(-30.0, min(30.0, belief[n])))
            up[n] = log((stay * odds + leave) / (enter * odds + out))
            belief[parents[n]] += up[n]
        for n in range(1, len(parents)):
            odds = exp(max(-30.0, min(30.0, belief[parents[n]] - up[n])))
            belief[n] += log((stay * odds + enter) / (leave * odds + out))
        return belief


def _plain(text: str) -> str:
    """Decode character references and turn white space into single blanks."""
    if "&" in text:
        only = set(_REFERENCE.findall(text))
        text = text.replace("&amp;", "&") if only == {"&amp;"} else unescape(text)
    return " ".join(text.split())


def main_text(html: str, model: ContentModel) -> str:
    """The page's content blocks in page order, one per line."""
    page = Page(html)
    belief, blocks, block = model.marginals(page), [], []
    for node, text in page.texts:
        if node >= 0:
            if belief[node] > 0:
                block.append(text)
        elif block:
            blocks.append(_plain("".join(block)))
            block = []
    blocks.append(_plain("".join(block)))
    return "\n".join(b for b in blocks if b)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in batches:
        for html in batch["html"]:
            page = Page(html.as_py().decode())
            labels = page.labels()
            for node in range(1, len(page.parents)) if labels else ():
                counts.update((f, labels[node]) for f in page.features(node))
                counts["child of content" if labels[page.parents[node]] else "child of other", labels[node]] += 1
    rows = [{"feature": f, "content": on, "n": n} for (f, on), n in counts.items()]
    yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
        [("feature", pa.string()), ("content", pa.bool_()), ("n", pa.int64())]))


def train(pages: DataFrame, key: str = "page_id", html: str = "html") -> ContentModel:
    """Count the potentials on ``TRAINING_PAGES`` pages that mark their article.

    Taken are the pages with the smallest hash of their key. Without any such page, the
    model knows only the tags and words that name a part outright.
    """
    marked = (pages.where(F.col(html).rlike("(?i)<(article|main)[ >]"))
              .select(F.col(key).alias("id"), F.col(html).alias("html")))
    picked = (marked.select("id", F.xxhash64("id").alias("h")).orderBy("h", "id")
              .limit(TRAINING_PAGES).select("id").distinct())
    counts = (marked.join(F.broadcast(picked), "id", "left_semi")
              .select(utf8("html").alias("html")).mapInArrow(_count, "feature string, content boolean, n long")
              .groupBy("feature", "content").agg(F.sum("n").alias("n"))
              # Rare class words say little; this bounds the model.
              .orderBy(F.desc("n"), "feature", "content").limit(20_000))
    return ContentModel({(r["feature"], r["content"]): r["n"] for r in counts.toLocalIterator()})


def extract(pages: DataFrame, model: ContentModel, html: str = "html", to: str = "text") -> DataFrame:
    """Replace column ``html`` by column ``to`` with the page's main text.

    A null or empty page, and one without content, gives an empty text. Broken markup is
    read as far as it goes: unclosed elements end with their parent, and unknown tags count
    as blocks. An existing column ``to`` is replaced.
    """
    kept = [c for c in pages.columns if c not in (html, to)]
    schema = pages.select(*kept, F.lit("").alias(to)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py().decode(), model) for page in batch["_html"]], pa.string())
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], texts], names=[*kept, to])

    return pages.select(*kept, utf8(html).alias("_html")).mapInArrow(run, schema)
