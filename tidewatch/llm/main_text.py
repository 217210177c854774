"""The main text of web pages by the distribution of text over lines.

A page without its markup is a list of lines, many of them empty.  Summed over a
few lines, text surges where the article begins and dives to nothing where it
ends.  Elements that never belong to an article (menus, forms, adverts, comments
and the like) leave empty lines; what lies between a surge and its dive stays,
with the short lines of the same element.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.session import ship_package
from tidewatch.sources.tables import read_table, spread

WINDOW = 3
SURGE_CHARS = 86

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
DROPPED = {"aside", "button", "canvas", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript",
           "object", "script", "select", "style", "svg", "template", "textarea", "title"}
CONTAINERS = {"article", "body", "div", "main", "section", "table", "td"}
BLOCKS = CONTAINERS | {"address", "blockquote", "caption", "center", "dd", "details", "dl", "dt", "fieldset", "figcaption",
                       "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "li", "ol", "p",
                       "pre", "summary", "tbody", "tfoot", "th", "thead", "tr", "ul"}
HEAD_CONTENT = {"base", "basefont", "bgsound", "head", "link", "meta", "noscript", "script", "style", "template", "title"}
CELLS, ROW_GROUPS = {"td", "th"}, {"tbody", "tfoot", "thead"}
#: Elements whose end tag may be left out, with the start tags that end them.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "p": (BLOCKS | {"aside", "dialog", "footer", "form", "menu", "nav"}) - {"html", "body", "caption"},
            **dict.fromkeys(CELLS, CELLS | {"tr"} | ROW_GROUPS), "tr": {"tr"} | ROW_GROUPS, **dict.fromkeys(ROW_GROUPS, ROW_GROUPS)}
#: How far up a start tag ends elements; other tags only end the innermost block.
SCOPES = {"li": {"ul", "ol", "menu", "table"}, **dict.fromkeys(("dt", "dd"), {"dl", "table"}),
          **dict.fromkeys(CELLS | {"tr"} | ROW_GROUPS, {"table"})}
#: Names in a class, id or role that mark an element as no part of the article.
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement advertisements advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer login masthead menu modal nav navbar navigation "
    "newsletter notice notices popup promo promos promoted related replies respond share sharing sidebar signup social "
    "sponsored sponsor sponsors subscribe toolbar widget".split())
#: Words that may stand next to these in one name, as in "nav-item" or "sidebar-left".
NEUTRAL_WORDS = set(
    "area article bar block bottom box button buttons container form global group holder icons inner item items left link "
    "links list main outer overlay page panel post posts primary right secondary section site slot small top unit wrap "
    "wrapper".split())


#: Names of page parts that an article may stand in all the same.
LAYOUT_NAMES = set("alert banner complementary masthead menu modal nav navbar navigation notice notices popup sidebar toolbar widget".split())


def is_aside_name(name: str) -> bool:
    """Whether a whole name, not only a part of it, marks what is no part of an article."""
    words = _words(name)
    return any(w in ASIDE_NAMES for w in words) and all(w in ASIDE_NAMES or w in NEUTRAL_WORDS for w in words)


def _words(name: str) -> list[str]:
    return [w for w in re.split(r"[^a-z]+", name.lower()) if w]


class PageLines(HTMLParser):
    """Lines of a page with the element that each stands in; dropped elements leave a gap.

    Elements dropped for their name are read like others; ``without_asides`` empties
    their lines once it is known that the article stands elsewhere.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines, self.words = [], []  # lines: (text, element, whether inside an article)
        self.open, self.n_open = [(0, "html")], 0
        self.tags, self.skipped, self.skipped_at = [], "", 0  # tags: the open blocks, and what is skipped
        self.asides, self.aside_of = [0], {}  # the aside around each aside, and around lines
        self.inside = []  # open asides: (number, place in tags, tag)
        self.may_hold = [False]  # asides that may hold the article, for their name and an article element in them
        self.named_for_layout = [False]
        self.n_open_of = Counter()

    def parse_marked_section(self, i, report=1):
        """HTML knows no such declarations (``<![``...) and reads them as comments."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def handle_starttag(self, tag, attrs):
        self._end_implied(tag)
        if tag not in VOID and self._is_tracked(tag):
            self.tags.append(tag)
        if self.skipped:
            pass
        elif tag in VOID:
            self.words.append(" ")
            if tag == "hr":
                self.end_line()
        elif tag in DROPPED or tag == "header" and not self._in_article():
            self.end_line()
            self.lines += [("", 0, False)] * WINDOW
            self.skipped, self.skipped_at = tag, len(self.tags) - 1
        else:
            if self._is_aside(tag, attrs):
                self._start_aside(tag, attrs)
            if tag in BLOCKS:
                self.end_line()
            if tag in CONTAINERS:
                self.n_open += 1
                self.open.append((self.n_open, tag))
                self.n_open_of[tag] += 1
                if tag in ("article", "main"):
                    for number, _, _ in self.inside:
                        self.may_hold[number] = self.may_hold[number] or self.named_for_layout[number]
                self.lines.append(("", 0, False))

    def handle_startendtag(self, tag, attrs):
        if tag in VOID or tag not in DROPPED:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        at = self._opened_at(tag)
        if at is not None:
            del self.tags[at:]
            self._end_asides()
        if self.skipped:
            if at is None or at > self.skipped_at:
                return
            self.skipped = ""
            if at == self.skipped_at:
                return
        if tag in BLOCKS:
            self.end_line()
            if tag in CONTAINERS and self.n_open_of[tag]:
                closed = None
                while closed != tag:
                    closed = self.open.pop()[1]
                    self.n_open_of[closed] -= 1
                self.lines.append(("", 0, False))

    def handle_data(self, data):
        if self.skipped == "head" and self.tags[-1] == "head" and data.strip():
            self._end_implied("body")
        if not self.skipped:
            self.words.append(data)

    def end_line(self):
        if self.words:
            text = " ".join("".join(self.words).split())
            self.words = []
            if text:
                if self.inside:
                    self.aside_of[len(self.lines)] = self.inside[-1][0]
                self.lines.append((text, self.open[-1][0], self._in_article()))

    def _end_implied(self, tag):
        """End the elements that the start of ``tag`` ends in HTML, without a tag of their own."""
        if "head" in self.tags[:3] and (tag == "body" or self.tags[-1] == "head" and tag not in HEAD_CONTENT):
            del self.tags[self.tags.index("head"):]
        scope = SCOPES.get(tag)
        for at in range(len(self.tags) - 1, -1, -1):
            if tag in ENDED_BY.get(self.tags[at], ()):
                del self.tags[at:]
            elif self.tags[at] in (scope or BLOCKS | DROPPED):
                break
        if self.skipped and len(self.tags) <= self.skipped_at:
            self.skipped = ""
        self._end_asides()

    def _opened_at(self, tag):
        """Where the element that an end tag ends is in ``tags``; cells and tables hold back tags of other kinds."""
        if self._is_tracked(tag):
            for at in range(len(self.tags) - 1, -1, -1):
                if self.tags[at] == tag:
                    return at
                if self.tags[at] in ("td", "th", "table") and tag not in ("td", "th", "tr", "tbody", "tfoot", "thead", "table", "body", "html"):
                    return None
        return None

    def _in_article(self):
        return self.n_open_of["article"] + self.n_open_of["main"] > 0

    def _is_aside(self, tag, attrs):
        return tag not in ("html", "body", "main", "header") and any(
            name in ("class", "id", "role") and value and any(map(is_aside_name, value.split())) for name, value in attrs)

    def _is_tracked(self, tag):
        return tag in BLOCKS or tag in DROPPED or any(tag == kind for _, _, kind in self.inside)

    def _start_aside(self, tag, attrs):
        self.end_line()
        self.lines += [("", 0, False)] * WINDOW
        if not self._is_tracked(tag):
            self.tags.append(tag)
        self.asides.append(self.inside[-1][0] if self.inside else 0)
        names = [w for name, value in attrs if name in ("class", "id", "role") and value for w in _words(value) if w in ASIDE_NAMES]
        self.named_for_layout.append(all(w in LAYOUT_NAMES for w in names))
        self.may_hold.append(False)
        self.inside.append((len(self.asides) - 1, len(self.tags) - 1, tag))

    def _end_asides(self):
        while self.inside and len(self.tags) <= self.inside[-1][1]:
            self.end_line()
            self.inside.pop()

    def without_asides(self):
        """The lines, with those of asides emptied.

        If the rest of the page has an article of its own, only an aside that is named for the layout and
        holds an article element stays.  If it has none, an aside with most of the page's text stays.
        """
        sizes = [0] * len(self.asides)
        for line, aside in self.aside_of.items():
            sizes[aside] += len(self.lines[line][0])
        for aside in range(len(sizes) - 1, 0, -1):
            sizes[self.asides[aside]] += sizes[aside]
        rest = [("", 0, False) if i in self.aside_of else line for i, line in enumerate(self.lines)]
        elsewhere = any(text and inside for text, _, inside in rest) or max(_surges(rest), default=0) >= SURGE_CHARS
        total, gone = sum(len(text) for text, _, _ in self.lines), [False]
        for aside in range(1, len(sizes)):
            stays = self.may_hold[aside] if elsewhere else 2 * sizes[aside] > total
            gone.append(gone[self.asides[aside]] or not stays)
        return [("", 0, False) if gone[self.aside_of.get(i, 0)] else line for i, line in enumerate(self.lines)]


def _surges(lines: list[tuple]) -> list[int]:
    """The text in each window of lines."""
    sizes = [len(text) for text, _, _ in lines] + [0] * WINDOW
    return [sum(sizes[i:i + WINDOW]) for i in range(len(lines) + 1)]


def complete_part(html: str) -> str:
    """A page without a comment or tag that its end cuts off, which a parser would look for again and again."""
    html = re.sub("<!---?>", "", html)  # empty comments
    comment = html.find("<!--", html.rfind("-->") + 1)
    html = html if comment < 0 else html[:comment]
    tag = re.compile("<[a-zA-Z/!?]").search(html, html.rfind(">") + 1)
    return html[:tag.start()] if tag else html


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by an empty line."""
    page = PageLines()
    page.feed(complete_part(html or ""))
    page.close()
    page.end_line()
    lines, regions = page.without_asides(), []
    start, surge = None, 0
    for i, block in enumerate(_surges(lines)):
        if block and start is None:
            start, surge = i, 0
        surge = max(surge, block)
        if not block and start is not None:  # the dive
            regions.append((surge, start, i))
            start = None
    if not regions:
        return ""
    least = min(SURGE_CHARS, max(regions)[0])
    kept = {i for surge, a, b in regions if surge >= least for i in range(a, b) if lines[i][0]}
    surge_in, surge_out = (max(sum(len(text) for text, _, inside in lines[i:i + WINDOW] if inside == within)
                               for i in range(len(lines))) for within in (True, False))
    if surge_in >= surge_out and any(lines[i][2] for i in kept):
        kept = {i for i in kept if lines[i][2]}
    elements = {lines[i][1] for i in kept}
    return "\n\n".join(text for i, (text, element, _) in enumerate(lines) if text and (i in kept or element in elements))


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """All columns of ``pages`` but ``html_col``, which ``text`` replaces.

    Null, empty and text-free pages have an empty text.  A column that is already
    named ``text`` is replaced too.
    """
    ship_package(pages.sparkSession)
    text = F.pandas_udf(lambda html: html.map(main_text, na_action=None), "string")
    rest = [c for c in pages.columns if c not in (html_col, "text")]
    return pages.select(*rest, text(F.col(html_col)).alias("text"))


def main_text_query(spark: SparkSession, base: str) -> DataFrame:
    """The article text of every web page, without menus, adverts, forms and comments."""
    return extract_main_text(spread(read_table(spark, base, "pages"))).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
