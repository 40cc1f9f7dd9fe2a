"""Extract the main text of web pages by tree scoring.

Every paragraph earns points for its length and its commas and passes them to
its ancestors, less with each step up. A container's points are discounted by
the share of its text that is links. The best container is the article; its
siblings that score well or read like prose are kept too. Parts whose tag or
name marks them as menus, adverts, forms, comments and the like never count.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.frames import Carried

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run on in a line of text; all others start a block of their own.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
UNSEEN = frozenset("script style head title template noscript svg math iframe object canvas audio video map datalist".split())
AROUND = frozenset("nav aside footer form button select textarea dialog menu fieldset".split())
#: Elements that belong to the head; any other one, and any text, ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements that a new block ends if they are still open.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}
#: Words in a class, id or role that mark parts around the article.
NAMES_AROUND = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|footer|gdpr|masthead|menu|modal"
    r"|nav|navbar|navigation|newsletter|notice|pager|pagination|popup|promo|promoted|related|replies|respond|search|share|sharing|sidebar|signup|social|sponsor"
    r"|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
SPACE = re.compile(r"\s+")


class Node:
    """An open or closed element. What depends on its ancestors is stored, so that deep pages need no long walks."""

    __slots__ = ("tag", "parent", "around", "block", "article", "kept", "points", "letters", "linked")

    def __init__(self, tag: str, parent: Node | None, around: bool):
        self.tag, self.parent, self.around, self.kept = tag, parent, around, False
        #: The nearest element that is a block, and whether there is an article around.
        self.block: Node = parent.block if parent and tag in INLINE else self
        self.article: bool = tag in ("article", "main") or bool(parent and parent.article)
        self.points = 0.0
        self.letters = self.linked = 0


class Page(HTMLParser):
    """The text blocks of a page, each with the element that holds it, and the scored elements."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.at = Node("", None, False)
        self.nodes, self.open = [self.at], Counter()
        self.blocks: list[tuple[str, Node]] = []
        self.pieces: list[str] = []
        self.links = self.linked = 0
        self.feed(html)
        self.close()
        self.end_block()
        for node in reversed(self.nodes[1:]):  # children come after their parents
            node.parent.letters += node.letters
            node.parent.linked += node.linked

    def end_block(self) -> None:
        text = SPACE.sub(" ", "".join(self.pieces)).strip()
        holder = self.at.block
        if text:
            self.blocks.append((text, holder))
            holder.letters += len(text)
            holder.linked += min(self.linked, len(text))
            points, node = 1 + min(len(text) / 100, 3) + text.count(",") + text.count("，") + text.count("、"), holder
            for step in range(1, 6):
                if node:
                    node.points += points / step
                    node = node.parent
        self.pieces, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.at.tag == "head" and tag not in IN_HEAD:
            self._close(self.at)
        if tag == "br":
            self.pieces.append(" ")
        if tag in VOID:
            return
        if tag not in INLINE:
            self.end_block()
            self._leave({"p"} | ENDED_BY.get(tag, set()))
        parent = self.at
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        hidden = any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)
        around = tag in AROUND or tag in UNSEEN or hidden or (tag == "header" and not parent.article)
        around = around or (tag not in ("html", "body", "article", "main") and bool(named) and bool(NAMES_AROUND.search(named)))
        around = around or (tag == "article" and bool(re.search("comment|reply", named, re.IGNORECASE)))
        self.at = Node(tag, parent, parent.around or around)
        self.nodes.append(self.at)
        self.open[tag] += 1
        self.links += tag == "a"

    def _leave(self, tags: set[str]) -> None:
        """Close the nearest open elements of ``tags``, unless another container is in between."""
        while self.at.block.tag in tags:
            self._close(self.at.block)

    def _close(self, node: Node) -> None:
        while self.at is not node.parent:
            self.links -= self.at.tag == "a"
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def handle_endtag(self, tag: str) -> None:
        if not self.open[tag]:
            return
        if tag not in INLINE:
            self.end_block()
        node = self.at
        while node.tag != tag:
            node = node.parent
        self._close(node)

    def handle_data(self, data: str) -> None:
        if self.at.tag == "head" and data.strip():
            self._close(self.at)
        if not self.at.around:
            self.pieces.append(data)
            if self.links:
                self.linked += len(data)


def _score(node: Node) -> float:
    return node.points * (1 - node.linked / node.letters) if node.letters else 0.0


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one a line; empty if the page has no text."""
    page = Page(html or "")
    scores: dict[Node, float] = {}
    for _, node in page.blocks:
        while node and node not in scores:
            scores[node] = _score(node)
            node = node.parent
    if not scores:
        return ""
    best = max((n for n in scores if n.tag not in ("p", "li", "h1", "h2", "h3", "h4", "h5", "h6") or n.parent is None), key=scores.__getitem__)
    # An element that declares itself the article is taken as a whole.
    node = best
    while node:
        if node.tag in ("article", "main"):
            best = node
            break
        node = node.parent
    floor, kept = max(2.0, 0.2 * scores.get(best, 0)), {best}
    if best.tag not in ("article", "main") and best.parent:
        for node, points in scores.items():
            if node.parent is best.parent and (points >= floor or (node.tag in ("p", "h1") and node.linked < 0.25 * node.letters)):
                kept.add(node)
    for node in page.nodes:
        node.kept = node in kept or bool(node.parent and node.parent.kept)
    return "\n".join(text for text, node in page.blocks if node.kept)


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each page.

    White space within a block is one space and character references are
    decoded; nothing else of the article is changed, dropped or capped. Null
    and empty pages, and pages without text, give an empty text. Broken or
    truncated markup is read as far as it goes.
    """
    carried = Carried(pages)
    column = carried[html]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = [n for n in batch.schema.names if n != column]
            texts = pa.array([main_text(h) for h in batch.column(column).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in others], batch.column(column), texts], [*others, column, "main_text"])

    others = [c for c in carried.frame.columns if c != column]
    frame = carried.frame.select(*others, column)
    return carried.restore(frame.mapInArrow(run, frame.withColumn("main_text", F.lit("")).schema), text=F.col("main_text"))
