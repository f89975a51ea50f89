"""Main text of web pages by minimum cut.

A page is a sequence of text blocks.  A linear classifier scores each block
from its markup, link density and wording; the score is the block's capacity
to the content or to the boilerplate terminal.  Neighbouring blocks, and more
so neighbours in the same part of the page, are tied by smoothness edges.
The minimum cut, found by maximum flow, separates content from boilerplate
at the least total cost.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm import tables

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^<>"']++|"[^"]*+"|'[^']*+')*+|[^<>]*+)>
    |<[!?][^>]*+>""",
    re.S | re.I | re.X,
)
_NAMING = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is never text of the page.  Without an end, those of plain text run to the end of the page.
PLAIN_TEXT_TAGS = frozenset("script style textarea title".split())
HIDDEN_TAGS = PLAIN_TEXT_TAGS | frozenset("iframe noscript object svg template".split())
_ENDS = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in HIDDEN_TAGS}

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements that hold one text among others; blocks in them belong to the part of the page around.
TEXT_TAGS = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th tr".split())
# Elements and class names that tell what a part of a page is for.
BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav select".split())
CONTENT_TAGS = frozenset("article main".split())
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
    copyright disclaimer discussion disqus footer header login masthead menu modal nav navbar navigation newsletter notice
    notices pager pagination popup promo promotion recommended related replies reply share sharing sidebar signup
    social sponsor sponsored subscribe toolbar widget""".split()
)
CONTENT_NAMES = frozenset("article articlebody content entry main post story".split())
# Names of page parts that also stand in the class of an element around the whole page.
LAYOUT_NAMES = frozenset("banner header menu nav navbar navigation sidebar toolbar".split())
# What visitors write is never the page's own text, though it may stand in articles.
COMMENT_NAMES = frozenset("comment comments discussion disqus replies reply".split())
# A class such as "with-sidebar" or "comments-closed" tells a state of the page, not what the element holds.
STATE_WORDS = frozenset("closed disabled enabled has hidden is no off on open with without".split())
# Words that add nothing to a name: "site-footer" is a footer, while "social-science" need not be about sharing.
PLAIN_WORDS = frozenset(
    """area bar block body bottom box buttons col column container global group inner item items left links list page
    panel posts primary right section secondary site thread top wrap wrapper""".split()
)


@dataclass(frozen=True)
class Costs:
    """Weights of the classifier and of the smoothness edges, in one unit: positive for content."""

    boilerplate_tag: float = -8.0
    boilerplate_name: float = -5.0
    # For a class that has a boilerplate name among words of other meaning.
    vague_name: float = -0.5
    content_markup: float = 6.0
    # For a block that is nothing but links, in proportion below that.
    links: float = -4.0
    # For a block of 20 words or more, in proportion below that.
    words: float = 3.0
    no_sentence: float = -1.0
    copyright_sign: float = -4.0
    neighbour: float = 0.2
    same_part: float = 0.5


@dataclass
class Block:
    text: str
    parent: int
    # The element around it that is more than one paragraph, item or cell.
    part: int
    markup: float
    link_share: float
    heading: bool


@dataclass
class Element:
    """What the markup of one element says, and how many characters of unlinked text lie in it."""

    parent: int
    # The cost of a boilerplate tag or name, 0 without one.
    boilerplate: float = 0.0
    content: bool = False
    # A boilerplate mark that an element around the page's text may carry too.
    layout: bool = False
    comments: bool = False
    vague: bool = False
    text: int = 0
    # The part of ``text`` that lies in content elements.
    content_text: int = 0


def _named(attributes: str) -> tuple[set[str], bool, bool]:
    """Boilerplate names of an element, whether it is named as content, and whether a boilerplate name is only part of a class."""
    marks: set[str] = set()
    good = vague = False
    for m in _NAMING.finditer(attributes):
        for token in (m[1] or m[2] or m[3] or "").split():
            words = [w.lower() for w in _NAME.findall(token)]
            if not STATE_WORDS.isdisjoint(words):
                continue
            found = BOILERPLATE_NAMES.intersection(words)
            content = not CONTENT_NAMES.isdisjoint(words)
            if not found:
                good = good or content
            elif content:
                # "main-menu" is a menu, but "entry-header" belongs to the entry.
                marks |= {words[-1]} & found - {"header", "banner"}
            elif all(w in found or w in PLAIN_WORDS for w in words) and found != {"widget"}:
                marks |= found
            else:
                vague = True
    return marks, good, vague


def _evidence(tag: str, attributes: str, inside_content: bool, costs: Costs) -> tuple[float, bool, bool, bool, bool]:
    """The fields ``boilerplate`` to ``vague`` of an element."""
    bad = costs.boilerplate_tag if tag in BOILERPLATE_TAGS or (tag == "header" and not inside_content) else 0.0
    good, layout, comments, vague = tag in CONTENT_TAGS, tag == "form", False, False
    if attributes and tag not in ("html", "body"):
        marks, named_good, vague = _named(attributes)
        comments = not named_good and not marks.isdisjoint(COMMENT_NAMES)
        # An element with names of both sorts says nothing either way.
        if marks and not named_good and (comments or not good):
            layout = marks <= LAYOUT_NAMES and (layout or not bad)
            bad, good = min(bad, costs.boilerplate_name), False
        good = good or (named_good and not marks)
    return bad, good, layout, comments, vague


def _marks(elements: list[Element], costs: Costs) -> list[float]:
    """What the markup around each element says about its text; parents stand before their children.

    Most often a boilerplate mark holds for all that is inside.  But a form
    or a layout class around most of the text says nothing about it, and
    content elements outweigh a mark around them when they hold most of the
    text.  Comment sections always stay boilerplate.
    """
    # Text that may be content: outside boilerplate, in layout elements, or in content elements.
    possible = 0
    state = [(False, False)] * len(elements)
    for i, e in enumerate(elements):
        comments, closed = state[e.parent]
        comments = comments or e.comments
        closed = comments or (e.boilerplate < 0 and not e.layout) or (closed and not e.content)
        state[i] = comments, closed
        possible += 0 if closed else e.text
    outweighed = set()
    for i in range(len(elements) - 1, 0, -1):
        e, parent = elements[i], elements[elements[i].parent]
        if e.content:
            e.content_text = e.text
        if e.boilerplate:
            if e.layout and 2 * e.text > possible:
                e.boilerplate = 0.0
            elif not e.comments and 2 * e.content_text > possible:
                outweighed.add(i)
                e.text = e.content_text
            else:
                continue
        parent.text += e.text
        parent.content_text += e.content_text
    # Cost of the boilerplate around, inside content, whether a content element ends the boilerplate, and vague names.
    inside = [(0.0, False, False, False)] * len(elements)
    for i, e in enumerate(elements):
        bad, good, open_, vague = inside[e.parent]
        if e.boilerplate:
            open_ = i in outweighed and (open_ or not bad)
            bad = min(bad, e.boilerplate)
        if e.content and open_:
            bad = 0.0
        inside[i] = bad, good or e.content, open_, vague or e.vague
    return [bad or costs.content_markup * good + costs.vague_name * vague for bad, good, _, vague in inside]


def blocks(html: str, costs: Costs = Costs()) -> list[Block]:
    """Text blocks of a page in order: text between block-level tags, with white space collapsed.

    The time is linear in the page, also where elements are never closed.
    """
    out: list[Block] = []
    elements = [Element(0)]
    # Open block-level elements: tag, number, whether inside content, and number of the part.
    stack: list[tuple[str, int, bool, int]] = [("", 0, False, 0)]
    open_tags: Counter[str] = Counter()
    endless: set[str] = set()
    pieces: list[str] = []
    linked, links, at = 0, 0, 0
    heading = False

    def leave(depth: int) -> None:
        open_tags.subtract(e[0] for e in stack[depth:])
        del stack[depth:]

    def end_block() -> None:
        nonlocal linked
        if pieces:
            text = " ".join("".join(pieces).split())
            if text:
                _, parent, _, part = stack[-1]
                elements[parent].text += max(0, len(text) - linked)
                out.append(Block(text, parent, part, 0.0, min(1.0, linked / len(text)), heading))
            pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = unescape(text) if "&" in text else text
            pieces.append(text)
            linked += len(text) if links else 0

    while m := _MARKUP.search(html, at):
        add(html[at : m.start()])
        at = m.end()
        tag = m["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in HIDDEN_TAGS:
            if not m["close"] and tag not in endless and (tag in PLAIN_TEXT_TAGS or not m["attributes"].endswith("/")):
                end = _ENDS[tag].search(html, at)
                if end:
                    at = end.end()
                elif tag in PLAIN_TEXT_TAGS:
                    at = len(html)
                else:
                    endless.add(tag)
            continue
        if tag == "br":
            pieces.append(" ")
        elif tag == "a":
            links = 0 if m["close"] else 1
        if tag in INLINE:
            continue
        end_block()
        links = 0
        heading = tag in ("h1", "h2", "h3", "h4", "h5", "h6") and not m["close"]
        if m["close"]:
            if open_tags[tag]:
                leave(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag))
        elif tag not in VOID and not m["attributes"].endswith("/"):
            # A new block ends an open paragraph.
            if stack[-1][0] == "p" or (tag == stack[-1][0] == "li"):
                leave(len(stack) - 1)
            _, parent, inside_content, part = stack[-1]
            marks = _evidence(tag, m["attributes"], inside_content, costs)
            number = len(elements)
            stack.append((tag, number, inside_content or marks[1], part if tag in TEXT_TAGS else number))
            elements.append(Element(parent, *marks))
            open_tags[tag] += 1
    add(html[at:])
    end_block()
    marked = _marks(elements, costs)
    for block in out:
        block.markup = marked[block.parent]
    return out


def score(block: Block, costs: Costs = Costs()) -> float:
    """Content score of one block by itself."""
    words = block.text.count(" ") + 1
    total = block.markup + costs.links * block.link_share + costs.words * min(1.0, words / 20)
    if not block.heading and not re.search(r"[.!?:;…。！？]", block.text):
        total += costs.no_sentence
    if "©" in block.text:
        total += costs.copyright_sign
    return total


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Whether each node lies on the source side of a minimum cut.

    A positive score is the node's capacity from the source, a negative one
    its capacity to the sink; an edge has its capacity in both directions.
    Flow is sent along shortest paths first, all paths of one length
    together.
    """
    supply, demand = [max(s, 0.0) for s in scores], [max(-s, 0.0) for s in scores]
    arcs: list[list[int]] = [[] for _ in scores]
    head: list[int] = []
    room: list[float] = []
    for a, b, weight in edges:
        arcs[a].append(len(head))
        arcs[b].append(len(head) + 1)
        head += [b, a]
        room += [weight, weight]
    tiny = 1e-9
    while True:
        level = [0 if s > tiny else -1 for s in supply]
        queue = deque(i for i, s in enumerate(supply) if s > tiny)
        reached = False
        while queue:
            node = queue.popleft()
            reached = reached or demand[node] > tiny
            for arc in arcs[node]:
                if room[arc] > tiny and level[head[arc]] < 0:
                    level[head[arc]] = level[node] + 1
                    queue.append(head[arc])
        if not reached:
            return [x >= 0 for x in level]
        untried = [list(a) for a in arcs]
        for start, available in enumerate(supply):
            path: list[int] = []
            node = start
            while supply[start] > tiny:
                if demand[node] > tiny:
                    sent = min([supply[start], demand[node], *(room[a] for a in path)])
                    supply[start] -= sent
                    demand[node] -= sent
                    for arc in path:
                        room[arc] -= sent
                        room[arc ^ 1] += sent
                    path, node = [], start
                elif untried[node]:
                    arc = untried[node][-1]
                    if room[arc] > tiny and level[head[arc]] == level[node] + 1:
                        path.append(arc)
                        node = head[arc]
                    else:
                        untried[node].pop()
                elif path:
                    node = head[path.pop() ^ 1]
                    untried[node].pop()
                else:
                    break


def main_text(html: str | None, costs: Costs = Costs()) -> str:
    """The content blocks of a page, one per line; empty for a null page or one without content."""
    page = blocks(html or "", costs)
    edges = [(i, i + 1, costs.neighbour + costs.same_part * (page[i].part == page[i + 1].part)) for i in range(len(page) - 1)]
    # Blocks of one part that others stand between are near each other in the tree.
    latest: dict[int, int] = {}
    for i, block in enumerate(page):
        if latest.get(block.part, i - 1) != i - 1:
            edges.append((latest[block.part], i, costs.same_part))
        latest[block.part] = i
    content = minimum_cut([score(b, costs) for b in page], edges)
    return "\n".join(b.text for b, keep in zip(page, content) if keep)


def extracted(html: Column, costs: Costs = Costs()) -> Column:
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py(), costs) for p in pages], pa.string())

    return extract.asNondeterministic()(html)


def page_texts(pages: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """page_id, url and main text of every row of ``pages``; repeated rows have equal texts."""
    return pages.select("page_id", "url", extracted(F.col("html"), costs).alias("text"))


def main_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    return page_texts(tables.pages(spark, data_dir)).withColumn("n_chars", F.length("text").cast("long"))
