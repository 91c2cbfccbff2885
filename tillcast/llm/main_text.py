"""Main text of web pages by the distribution of text over the lines of a page.

Markup is stripped and the page falls into lines, one per block element. Menus, forms, adverts,
comments and the like are left out by their element or its name. The lengths of the remaining
lines are summed over a sliding window: where the sum surges the article begins, where it dives
the article ends.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3
SURGE = 80

INLINE = set("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s
    samp small span strike strong sub sup time tt u var wbr br input label button""".split())
VOID = set("area base br col embed frame hr img input link meta param source track wbr".split())
TEXT_BLOCKS = set("p li dt dd h1 h2 h3 h4 h5 h6 blockquote pre".split())
#: Their content is text, whatever it looks like.
RAW = set("script style title textarea iframe noembed noframes".split())
ASIDE = set("""nav aside footer form fieldset label button select datalist dialog menu noscript template svg object
    canvas audio video map""".split())
ASIDE_ROLES = set("navigation complementary contentinfo search form dialog alertdialog alert menu menubar toolbar".split())
COMMENT_NAMES = set("comment comments disqus respond replies".split())
ASIDE_NAMES = COMMENT_NAMES | set("""ad ads adv advert adverts advertisement advertisements sponsor sponsored promo banner
    cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe signup login
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager sidebar sidenav aside widget widgets
    related recommended recommendations trending share sharing social toolbar search footer copyright""".split())
#: Heads of the page; an article's own header holds its title.
HEAD_NAMES = set("header site-header page-header masthead topbar top-bar".split())

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"'=]|=\s*(?:"[^"]*"|'[^']*')?|["'])*+)>""")
PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>")
NAMES = re.compile(r"""(?:^|[\s"'])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HUMP = re.compile(r"(?<=[a-z])(?=[A-Z])")


class Page:
    """The elements of a page and its pieces of text, each with its line and innermost element."""

    def __init__(self, source: str):
        self.names, self.parents, self.first, self.last, self.aside = ["html"], [0], [0], [0], [""]
        self.pieces: list[tuple[int, int, str, bool]] = []
        self.line, self.open, self.counts, self.linked = 0, [0], Counter(), False
        self._read(source)
        while self.open:
            self._close(closed=False)

    def _read(self, source: str) -> None:
        at, tag_at, pattern = 0, source.find("<"), TAG
        while tag_at >= 0:
            tag = pattern.match(source, tag_at)
            if tag is None and pattern is TAG and source[tag_at + 1:tag_at + 2] not in ("!", "?"):
                tag = PLAIN_TAG.match(source, tag_at)
                if tag:  # an unpaired quote: look for tags of this page without regard to quotes
                    pattern = PLAIN_TAG
            if tag:
                self._text(source[at:tag_at])
                at = tag.end()
                name = tag[2].lower()
                if tag[1]:
                    self._end(name)
                elif name in RAW:
                    end = re.compile(f"</{name}[^>]*>", re.I).search(source, at)
                    at = end.end() if end else len(source)
                else:
                    self._start(name, tag[3])
            elif source.startswith(("<!", "<?", "</"), tag_at):
                self._text(source[at:tag_at])
                comment = source.startswith("<!--", tag_at)
                end = source.find("-->" if comment else ">", tag_at + 2)
                at = len(source) if end < 0 else end + (3 if comment else 1)
            elif source.find(">", tag_at) < 0:
                break
            tag_at = source.find("<", max(at, tag_at + 1))
        self._text(source[at:])

    def _text(self, text: str) -> None:
        if text:
            self.pieces.append((self.line, self.open[-1], text, self.linked))

    def _start(self, name: str, attributes: str) -> None:
        if name == "a":
            self.linked = True
        if name == "br":
            self._text(" ")
        block = name not in INLINE
        if block:
            self.line += 1
            if self.counts["p"]:
                self._end("p")
        if name == "li" and self.names[self.open[-1]] == "li":
            self._close(closed=True)
        why = self._why_aside(name, attributes)
        inside = self.counts[name] > 0  # so that an inner end tag does not end an inline element set aside
        if name not in VOID and (block or why or inside):
            self.open.append(len(self.names))
            self.counts[name] += 1
            self.names.append(name)
            self.parents.append(self.open[-2])
            self.first.append(self.line)
            self.last.append(self.line)
            self.aside.append(why)

    def _end(self, name: str) -> None:
        if name == "a" or name not in INLINE:
            self.linked = False
        if name not in INLINE:
            self.line += 1
        if name in INLINE and self.names[self.open[-1]] != name:
            return
        if self.counts[name]:
            while self.names[self.open[-1]] != name:
                self._close(closed=name not in ("article", "main", "body"))
            self._close(closed=True)

    def _close(self, closed: bool) -> None:
        element = self.open.pop()
        self.counts[self.names[element]] -= 1
        self.last[element] = self.line
        if not closed and self.aside[element]:
            self.aside[element] = "unclosed"

    def _why_aside(self, name: str, attributes: str) -> str:
        """Why an element is not part of an article: by ``element``, ``name`` or ``comment``, or empty."""
        in_article = self.counts["article"] or self.counts["main"]
        if name == "header":
            return "" if in_article else "element"
        if name == "form":
            return "name"
        if name in ASIDE:
            return "element"
        items = [name] if "-" in name else []
        for kind, *values in NAMES.findall(attributes) if attributes and name not in ("html", "body") else ():
            value = "".join(values)
            if kind.lower() == "role":
                if value.lower() in ASIDE_ROLES or value.lower() == "banner" and not in_article:
                    return "name"
            else:
                items += value.split()
        found = ""
        for item in items:
            item = HUMP.sub("-", item).lower().replace("_", "-")
            parts = set(item.split("-"))
            if parts & {"has", "with", "no", "without"}:
                continue
            if parts & COMMENT_NAMES:
                return "comment"
            if parts & ASIDE_NAMES or item in HEAD_NAMES and not in_article:
                found = "name"
        return found

    def set_aside(self) -> list[bool]:
        """Whether each element lies in one that is not part of an article.

        An element known by its name only, or without an end tag, stays if it holds the article.
        """
        holds = set()
        for element, name in enumerate(self.names):
            if name in ("article", "main") and not self.aside[element]:
                while element and element not in holds:
                    holds.add(element)
                    element = self.parents[element]
        dropped = [False]
        for element in range(1, len(self.names)):
            why = self.aside[element]
            own = why in ("element", "comment") or why and element not in holds
            dropped.append(dropped[self.parents[element]] or bool(own))
        return dropped


def dense_span(sizes: list[int], marked: bool) -> tuple[int, int]:
    """First and last line between the surge and the dive of the summed line lengths.

    Where markup names the article, ``sizes`` are 0 outside and any text is a surge. Elsewhere a
    window has to pass ``SURGE`` characters, or a quarter of the page's largest sum where that is
    less. Of several dense stretches, those with a quarter of the longest one's text count.
    """
    sums = [sum(sizes[i:i + WINDOW]) for i in range(len(sizes))]
    level = 0 if marked else min(SURGE, max(sums) / 4)
    stretches = []
    for dense, lines in groupby(range(len(sizes)), lambda i: sums[i] > level):
        if dense:
            lines = list(lines)
            stretches.append((sum(sizes[i] for i in lines), lines[0], lines[-1]))
    least = 0 if marked else max(stretches)[0] / 4
    chosen = [stretch for stretch in stretches if stretch[0] >= least]
    return chosen[0][1], chosen[-1][2]


def article_marks(page: Page, dropped: list[bool]) -> list[int]:
    """2 for elements in an article, 1 for those in the main part of the page, else 0."""
    marks = [0]
    for element in range(1, len(page.names)):
        own = {"article": 2, "main": 1}.get(page.names[element], 0)
        marks.append(0 if dropped[element] else max(own, marks[page.parents[element]]))
    return marks


def main_text(source: str | None) -> str:
    """The article of a page: one line per block, white space folded; empty if there is none."""
    page = Page(source or "")
    dropped = page.set_aside()
    marks = article_marks(page, dropped)
    lines = []  # number on the page, innermost element, text, characters outside links
    for number, pieces in groupby((p for p in page.pieces if not dropped[p[1]]), lambda piece: piece[0]):
        pieces = list(pieces)
        text = " ".join(html.unescape("".join(piece[2] for piece in pieces)).split())
        if text:
            lines.append((number, pieces[0][1], text, sum(len(p[2].strip()) for p in pieces if not p[3])))

    most = max((marks[line[1]] for line in lines), default=0)
    in_article = [most and (marks[line[1]] == most or marks[line[1]] and page.names[line[1]] == "h1") for line in lines]
    sizes = [len(line[2]) if inside else 0 if most else line[3] for line, inside in zip(lines, in_article)]
    if not any(sizes):
        return ""
    start, end = dense_span(sizes, bool(most))
    if most:
        return "\n".join(line[2] for line, size in zip(lines[start:end + 1], sizes[start:end + 1]) if size)
    start, end = _within_holder(page, lines, sizes, start, end)
    return "\n".join(line[2] for line in lines[start:end + 1])


def _within_holder(page: Page, lines: list[tuple], sizes: list[int], start: int, end: int) -> tuple[int, int]:
    """Move the ends of a dense span to those of the element around its longer lines.

    Short first and last paragraphs thus stay, and short lines of other elements go, except for
    titles. Nothing changes where only the page as a whole holds the lines.
    """
    level = min(SURGE, max(sizes)) / WINDOW
    long = [i for i in range(start, end + 1) if sizes[i] >= level]
    holder = lines[long[0]][1]
    while holder and (page.last[holder] < lines[long[-1]][0] or page.names[holder] in TEXT_BLOCKS):
        holder = page.parents[holder]
    if page.names[holder] in ("html", "body"):
        return start, end
    within = [i for i, line in enumerate(lines) if page.first[holder] <= line[0] <= page.last[holder] and sizes[i]]
    titles = [i for i in range(start, within[0]) if page.names[lines[i][1]] in ("h1", "h2")]
    return min(titles + within[:1]), within[-1]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the page's article, and ``n_chars``, its length in characters.

    Null and empty pages and pages without an article give an empty text. Other columns stay,
    except for earlier ones named ``text`` or ``n_chars``.
    """
    @F.pandas_udf("string")
    def texts(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series([main_text(source) for source in part], dtype=object)

    return pages.withColumn("text", texts("html")).withColumn("n_chars", F.length("text").cast("long")).drop("html")
