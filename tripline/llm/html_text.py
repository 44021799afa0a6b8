"""Main text of web pages by composite text density."""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from tripline.llm.shared import map_text

#: Elements without text to read.
UNREAD = set("head title script style noscript template iframe object svg canvas".split())
#: Elements that never hold a page's main text.
BOILERPLATE = set("nav aside footer button select menu dialog".split())
#: Parts of class names and ids that tell the same of other elements, unless these turn out to wrap the page's densest text.
HINTS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies consent "
    "disclaimer footer header masthead menu modal nav navbar navigation newsletter notice notices popup promo promotion "
    "related respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Elements that hold the main text whatever their class names say.
_SPARED = {"html", "body", "main", "article"}
#: An element that holds one of these may be a wrapper around the page, whatever its class names say.
_WRAPPED = {"nav", "header", "footer", "aside", "main", "article", "h1"}
#: How many times as dense the text in such a wrapper must be as all text outside.
_DENSER = 4
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements whose start ends an open one of the same group.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_ENDS |= {"option": {"option"}}
_BARRIERS = {"ul", "ol", "dl", "table", "div", "article", "section", "main", "body", "td", "th", "blockquote"}


class _Page(HTMLParser):
    """The page as a list of nodes, each with the stretch of text pieces that it covers.

    An element that looks like boilerplate starts a region of its own: its
    text and tags don't count for the nodes around it.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.pieces: list[str] = []  # an empty piece parts two blocks
        self.owner: list[int] = []  # the region of each piece
        self.parent, self.begin, self.end, self.region = [-1], [0], [-1], [0]
        self.chars, self.tags, self.link_chars, self.link_tags = [0], [1], [0], [0]
        self.wrappers: dict[int, bool] = {}  # regions that class names made, and whether they may wrap the page
        self.open: list[tuple[str, int]] = []  # tag and node, -1 for what isn't read
        self.unread = self.links = 0

    def _add(self, piece: str, region: int):
        self.pieces.append(piece)
        self.owner.append(region)

    def handle_starttag(self, tag, attrs):
        if tag not in _INLINE:
            self._add("", -1)
            self._close_until({"p"}, _BARRIERS)
        if tag in _ENDS:
            self._close_until(_ENDS[tag], {"ul", "ol", "dl", "table", "select"})
        at = self.open[-1][1] if self.open else 0
        if not self.unread:
            self.tags[at] += 1
            self.link_tags[at] += tag == "a"
        if tag in _VOID:
            return
        if self.unread or tag in UNREAD:
            self.unread += 1
            self.open.append((tag, -1))
            self.links += tag == "a"
            return
        if tag in _WRAPPED:
            above = self.region[at]
            while above:
                if above in self.wrappers:
                    self.wrappers[above] = True
                above = self.region[self.parent[above]]
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        outside = not any(t in ("article", "main") for t, _ in self.open)
        sure = tag in BOILERPLATE or tag == "header" and outside
        hinted = tag == "form" or bool(names) and tag not in _SPARED and not HINTS.isdisjoint(re.split(r"[^a-z]+", names))
        node = len(self.parent)
        for column, value in (
            (self.parent, at), (self.begin, len(self.pieces)), (self.end, -1), (self.region, node if sure or hinted else self.region[at]),
            (self.chars, 0), (self.tags, 0), (self.link_chars, 0), (self.link_tags, 0),
        ):
            column.append(value)
        if hinted and not sure:
            self.wrappers[node] = False
        self.open.append((tag, node))
        self.links += tag == "a"

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and tag not in ("script", "style"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag not in _INLINE:
            self._add("", -1)
        self._close_until({tag}, {"article", "main", "body"} - {tag} if tag in _INLINE or tag == "p" else set())

    def _close_until(self, tags: set[str], barriers: set[str]):
        """Close the innermost open element of `tags` and all within it, unless a barrier is in between."""
        for depth in range(len(self.open) - 1, -1, -1):
            tag = self.open[depth][0]
            if tag in tags:
                while len(self.open) > depth:
                    tag, at = self.open.pop()
                    self.links -= tag == "a"
                    if at < 0:
                        self.unread -= 1
                    else:
                        self.end[at] = len(self.pieces)
                return
            if tag in barriers:
                return

    def handle_data(self, data):
        if self.unread:
            return
        at, size = self.open[-1][1] if self.open else 0, len(data) - data.count(" ")
        self._add(data, self.region[at])
        self.chars[at] += size
        if self.links:
            self.link_chars[at] += size

    def main_text(self) -> str:
        """The text of the subtree with the largest sum of densities, and of equally dense neighbours."""
        count = len(self.parent)
        self.end = [len(self.pieces) if e < 0 else e for e in self.end]
        for at in range(count - 1, 0, -1):
            if self.region[at] != at:
                for column in (self.chars, self.tags, self.link_chars, self.link_tags):
                    column[self.parent[at]] += column[at]
        density, sums, densest = [self._density(at) for at in range(count)], [0.0] * count, [0.0] * count
        for at in range(count):
            densest[self.region[at]] = max(densest[self.region[at]], density[at])
            if self.region[at] != at:
                sums[self.parent[at]] += density[at]
        root = max((r for r, wraps in self.wrappers.items() if wraps), key=lambda r: densest[r], default=0)
        if densest[root] <= _DENSER * densest[0]:
            root = 0
        nodes = [at for at in range(root, count) if self.region[at] == root]
        best = max(nodes, key=lambda at: (sums[at], -at))
        path = [best]
        while path[-1] != root:
            path.append(self.parent[path[-1]])
        least, above = min(density[at] for at in path), set(path)
        kept = [at for at in nodes if at == best or at not in above and self.parent[at] in above - {best} and density[at] >= least]
        blocks, block = [], []
        for at in kept:
            for i in range(self.begin[at], self.end[at] + 1):
                piece = self.pieces[i] if i < self.end[at] else ""
                if not piece:
                    blocks += "".join(block).split()
                    block = []
                elif self.owner[i] == root:
                    block.append(piece)
        return " ".join(blocks)

    def _density(self, at: int) -> float:
        """Characters per tag, the less the more of both are links."""
        chars, tags, region = self.chars[at], max(1, self.tags[at]), self.region[at]
        if not chars:
            return 0.0
        links, link_tags, other = max(1, self.link_chars[at]), max(1, self.link_tags[at]), max(1, chars - self.link_chars[at])
        base = math.log(chars / other * links + self.link_chars[region] / max(1, self.chars[region]) * chars + math.e)
        return chars / tags * math.log(max(1.0, chars / links * tags / link_tags)) / math.log(max(base, 1.0001))


def extract(html: str) -> str:
    """The main text of one page.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments are set apart first. Class names may mislead,
    as `has-sidebar` does on a wrapper around the whole page: if such an
    element holds far denser text than all that is left, its text is taken
    instead. Of the text so chosen, the subtree whose
    children have the largest sum of composite text densities (Sun et al.,
    2011) is taken whole, with neighbours on its way up to the body that
    are at least as dense as the least dense node of that way. Character
    references are decoded, white space becomes one space, and blocks are
    joined by one space.
    """
    page = _Page()
    page.feed(html)
    page.close()
    return page.main_text()


def main_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every page of `pages` (page_id, url, html); empty without main text or HTML."""

    def run(texts: list[bytes]) -> list[str]:
        return [extract(t.decode("utf-8", "replace")) for t in texts]

    return map_text(pages, run, "string", ["page_id", "url"], "html").withColumnRenamed("out", "text")
