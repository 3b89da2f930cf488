"""Find the main text of a web page by composite text density.

Elements that never hold the article (menus, footers, forms, scripts, adverts,
reader comments and the like) are left out while the page is read. For every
remaining block element the characters per tag are weighed down by the share of
link text; the element whose children have the greatest density in total holds
the article. Elements elsewhere join it when they are as dense as the thinnest
element between it and the page body.
"""

from __future__ import annotations

from collections import defaultdict
from html.parser import HTMLParser
from math import e, log

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s
    samp small span strike strong sub sup time tt u var""".split())
DROPPED = frozenset("""aside audio button canvas datalist dialog footer form frame iframe math menu nav noscript object
    script select style svg template textarea title video""".split())
# Names in class, id or role that mark an element as something other than the article.
DROPPED_NAMES = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter
    notice notices popup promo promoted promotion related replies search share sharing sidebar social sponsor sponsored
    subscribe widget""".split())
# An open element of the group is closed when another one of it begins.
CLOSED_BY_NEXT = {t: g for g in (("p",), ("li",), ("dt", "dd"), ("td", "th"), ("tr",), ("option",)) for t in g}


class _Page(HTMLParser):
    """Block elements in page order with their counts, and the text blocks between them."""

    def __init__(self, kept: frozenset[tuple[int, int]] = frozenset()) -> None:
        """``kept`` has the places of elements that are read whatever their names."""
        super().__init__(convert_charrefs=True)
        self.kept = kept
        # Places of elements left out by name that hold an article: first the outermost, then those within one, and so on.
        self.holders: list[set[tuple[int, int]]] = []
        self.fewest: int | None = None  # elements left out by name around the article that has the fewest
        self.tag, self.parent, self.chars, self.tags, self.link_chars, self.link_tags = ["html"], [-1], [0], [1], [0], [0]
        self.own = [0]
        self.stack: list[tuple[str, int]] = [("html", 0)]
        self.open = defaultdict(int, html=1)
        # What is left out: open elements, those of them left out by name (None for others), and how many of each tag.
        self.skipping: list[tuple[str, tuple[int, int] | None]] = []
        self.named: list[tuple[int, int]] = []
        self.hidden: dict[str, int] = defaultdict(int)
        self.links = 0
        self.blocks: list[tuple[int, str]] = []
        self.pieces: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        self.pieces.clear()
        if text:
            node = self.stack[-1][1]
            self.blocks.append((node, text))
            self.own[node] += len(text)

    def unwanted(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in DROPPED:
            return True
        if tag in ("html", "body", "main"):
            return False
        names = {w for k, v in attrs if k in ("class", "id", "role") and v for w in v.lower().split()}
        in_article = self.open["article"] or self.hidden["article"]
        if self.getpos() in self.kept or tag == "article" and not in_article:
            return False
        inside = in_article or self.open["main"] or self.hidden["main"]
        return bool(names & DROPPED_NAMES) or not inside and (tag == "header" or "header" in names)

    def skip(self, tag: str, unwanted: bool) -> None:
        place = self.getpos() if unwanted and tag not in DROPPED else None
        self.skipping.append((tag, place))
        self.hidden[tag] += 1
        if place:
            self.named.append(place)

    def unskip(self) -> str:
        tag, place = self.skipping.pop()
        self.hidden[tag] -= 1
        if place:
            self.named.pop()
        return tag

    def hold(self) -> None:
        """Note which elements left out by name hold the article that begins here."""
        depth = len(self.named)
        self.fewest = depth if self.fewest is None else min(self.fewest, depth)
        self.holders.extend(set() for _ in range(depth - len(self.holders)))
        for level in range(depth - 1, -1, -1):
            if self.named[level] in self.holders[level]:
                break  # noted for an earlier article, with all around it
            self.holders[level].add(self.named[level])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if len(self.skipping) == 1 and self.skipping[0][0] in CLOSED_BY_NEXT.get(tag, ()):
            self.unskip()
        if self.skipping:
            if tag not in VOID:
                unwanted = self.unwanted(tag, attrs)
                if tag == "article" and not unwanted and not any(self.hidden[t] for t in DROPPED):
                    self.hold()
                self.skip(tag, unwanted)
            return
        if tag in VOID:
            self.pieces.append(" ")
            self.tags[self.stack[-1][1]] += 1
            return
        if self.unwanted(tag, attrs):
            if tag not in INLINE:
                self.end_block()
            self.skip(tag, True)
            return
        if tag in INLINE:
            self.tags[self.stack[-1][1]] += 1
            if tag == "a":
                self.links += 1
                self.link_tags[self.stack[-1][1]] += 1
            self.stack.append((tag, self.stack[-1][1]))
            self.open[tag] += 1
            return
        self.end_block()
        self.close(CLOSED_BY_NEXT.get(tag, ()) or ("p",))
        self.stack.append((tag, len(self.tag)))
        self.open[tag] += 1
        self.parent.append(self.stack[-2][1])
        self.tag.append(tag)
        for counts, first in ((self.chars, 0), (self.tags, 1), (self.link_chars, 0), (self.link_tags, 0), (self.own, 0)):
            counts.append(first)

    def handle_endtag(self, tag: str) -> None:
        if self.skipping:
            if self.hidden[tag]:
                while self.unskip() != tag:
                    pass
                return
            if tag in INLINE or not self.open[tag]:
                return
            while self.skipping:  # left open inside an element that ends here
                self.unskip()
        if tag not in VOID:
            if tag not in INLINE:
                self.end_block()
            self.close((tag,))

    def close(self, tags: tuple[str, ...]) -> None:
        """Close the nearest open element of ``tags``; a paragraph or an inline element only within its own block."""
        if not (self.open[tags[0]] or self.open[tags[-1]]):
            return
        for at in range(len(self.stack) - 1, 0, -1):
            name = self.stack[at][0]
            if name in tags:
                for ended, _ in self.stack[at:]:
                    self.open[ended] -= 1
                    self.links -= ended == "a"
                del self.stack[at:]
                return
            if name not in INLINE and (tags[0] in INLINE or tags[0] in CLOSED_BY_NEXT):
                return

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.pieces.append(data)
            n = len(data) - data.count(" ")
            self.chars[self.stack[-1][1]] += n
            if self.links:
                self.link_chars[self.stack[-1][1]] += n


def _content_nodes(page: _Page) -> set[int]:
    """The elements whose subtrees hold the article."""
    n, parent = len(page.tag), page.parent
    for i in range(n - 1, 0, -1):
        for counts in (page.chars, page.tags, page.link_chars, page.link_tags):
            counts[parent[i]] += counts[i]
    linked = page.link_chars[0] / max(page.chars[0], 1)

    def density(i: int) -> float:
        c, t, lc, lt = page.chars[i], page.tags[i], page.link_chars[i], page.link_tags[i]
        if not c:
            return 0.0
        return c / t * log(1 + c * t / (max(lc, 1) * max(lt, 1))) / log(log(c * lc / max(c - lc, 1) + linked * c + e) + e - 1)

    dense = [density(i) for i in range(n)]
    total = [float(own) for own in page.own]
    for i in range(1, n):
        total[parent[i]] += dense[i]
    best = list(range(n))  # the element of greatest total in each subtree, the outermost of equals
    for i in range(n - 1, 0, -1):
        if total[best[i]] > total[best[parent[i]]]:
            best[parent[i]] = best[i]
    top, least = best[0], dense[best[0]]
    up = top
    while up > 0 and page.tag[up] != "body":
        least, up = min(least, dense[up]), parent[up]
    chosen = {best[i] for i in range(n) if dense[i] >= least and dense[i] > 0}
    up = top
    while up > 0:
        if page.tag[up] in ("article", "main"):
            chosen.add(up)
        up = parent[up]
    return chosen


def _read(html: str, kept: frozenset[tuple[int, int]] = frozenset()) -> _Page:
    page = _Page(kept)
    page.feed(html)
    HTMLParser.close(page)
    page.end_block()
    return page


def main_text(html: str | None) -> str:
    """The article of a page: its text blocks in page order, joined by blank lines; empty if there is none."""
    if not html:
        return ""
    page = _read(html)
    # Articles among comments or teasers stay out, unless the page has no other. Then those within the fewest such elements count.
    if page.fewest and "article" not in page.tag:
        page = _read(html, frozenset().union(*page.holders[:page.fewest]))
    chosen = _content_nodes(page)
    inside = [False] * len(page.tag)
    for i in range(len(page.tag)):
        inside[i] = i in chosen or i > 0 and inside[page.parent[i]]
    return "\n\n".join(text for node, text in page.blocks if inside[node])


def extract_main_text(html: Column) -> Column:
    """The main text of an html column; null and empty pages give empty text."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(html)
