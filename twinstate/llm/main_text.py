"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped into lines, one for each block of the page.  Menus, footers,
adverts, comments and other parts that the markup names as secondary become empty lines,
and so do forms, unless they wrap a text.  Sums of text length over a sliding window of lines then rise sharply
where the main text begins (a surge) and fall to nothing where it ends (a dive).
A rise counts once a window holds a sentence, or as much as the page's highest window
if no window does.  All lines from the first surge to the last dive are kept, and so are
titles and short blocks before and after them, up to a menu.  Links outside a marked
article count as no text, so that unmarked menus do not surge; text in an article counts
double, but does not silence text elsewhere.

Null pages, empty pages and pages without main text give an empty text.  Unclosed
and misnested tags are tolerated.  Every row gives one output row.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinstate.llm.common import python_tasks, read_table, text_or_empty

#: Lines in the sliding window.
WINDOW_LINES = 3
#: Characters in a window that make a surge.
SENTENCE = 80
#: Weight of text that the markup names as an article.
ARTICLE_WEIGHT = 2
#: Successive lines of nothing but links that make a menu.
MENU_LINES = 3
#: Characters that stand between the links of a menu.
SEPARATORS = " \t\r\n\xa0|/\\·•»«›‹>-–—,:"

_TAG_START = re.compile(r"<!--|<[!?]|<(/?)([a-zA-Z][^\s/>]*)")
_ATTRIBUTES = re.compile(r"""(?:[^>"']|"[^"]*"|'[^']*')*+>""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements whose content is no text of the page.
RAW = frozenset("script style noscript template svg annotation annotation-xml iframe object canvas title select textarea head".split())
#: Elements that flow within a line.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr img "
    "math maction merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt "
    "mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN = frozenset(("article", "main"))
SECONDARY = frozenset("nav footer aside menu dialog button".split())
#: Elements whose articles are teasers, unless the element was left open.
TEASING = frozenset("nav footer aside menu dialog".split())
#: Elements of running text, which names seldom make secondary within an article.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre section table".split())
#: Characters of text for each visible control, from which a form is a wrapper around a page.
FORM_TEXT = 200
#: Words in class, id or role that name a secondary part.
SECONDARY_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo cookie cookies consent gdpr comment "
    "comments commentlist disqus replies respond newsletter subscribe share sharing social related recommended "
    "popup modal breadcrumb breadcrumbs pagination sidebar complementary navigation nav navbar menu footer "
    "contentinfo notice alert login signup paywall".split())
#: Those of them that do so for running text in an article and for wrappers, too.
SURE_NAMES = frozenset("comment comments cookie cookies advert ad ads".split())
#: Words that name a secondary part only outside an article, where a header may hold the title.
OUTER_NAMES = frozenset("header banner masthead topbar toolbar search widget widgets".split())
#: Words that say nothing about a part.  With any other word, as in "social-history", a label names a topic.
PLAIN_NAMES = frozenset(
    "area articles bar block bottom box btn button buttons card cards form global group head icons inner item items left "
    "link links list message panel posts right row section site slot stories text title top unit zone".split())
#: Words that mark a wrapper around other parts.
WRAPPER_NAMES = frozenset("wrapper wrap layout main content page article container".split())


def _secondary(name: str, attributes: str, in_main: bool) -> bool:
    if name in SECONDARY or (name == "header" and not in_main):
        return True
    if name in MAIN or name in ("html", "body", "form") or "=" not in attributes:
        return False
    known = SECONDARY_NAMES | OUTER_NAMES | PLAIN_NAMES
    for found in _NAMES.findall(attributes):
        for label in "".join(found).lower().split():
            words = {word for word in re.split(r"[-_]+", label) if not word.isdigit()} - {""}
            if words & SURE_NAMES and words <= known | WRAPPER_NAMES:
                return True
            if (words & (SECONDARY_NAMES if in_main else SECONDARY_NAMES | OUTER_NAMES) and words <= known
                    and not (in_main and name in PROSE)):
                return True
    return False


class _Tags:
    """Finds the tags of a page, each part of which is read a bounded number of times."""

    def __init__(self, page: str):
        self.page, self.quotes = page, True

    def after(self, at: int) -> tuple[int, int, bool, str, str] | None:
        """Start, end, whether it closes, name and attributes of the next tag; comments have no name."""
        begin = _TAG_START.search(self.page, at)
        if begin is None:
            return None
        if begin[0] == "<!--":
            end = self.page.find("-->", begin.end())
            return begin.start(), end + 3 if end >= 0 else len(self.page), False, "", ""
        # A quotation mark without its counterpart would be looked for again in every tag.
        found = _ATTRIBUTES.match(self.page, begin.end()) if self.quotes and begin[2] else None
        self.quotes = self.quotes and (found is not None or not begin[2])
        end = found.end() if found else self.page.find(">", begin.end()) + 1
        if not end:
            return None
        return begin.start(), end, bool(begin[1]), (begin[2] or "").lower(), self.page[begin.end():end - 1]


def _closed(page: str, name: str) -> set[int]:
    """Ends of those start tags of an element that have an end tag."""
    begun, closed, tags, at = [], set(), _Tags(page), 0
    while tag := tags.after(at):
        _, at, closing, found, _ = tag
        if found == name:
            if not closing:
                begun.append(at)
            elif begun:
                closed.add(begun.pop())
    return closed


def page_lines(page: str) -> list[tuple[str, int, bool]]:
    """Lines of a page: text, characters outside links, and whether an article holds it."""
    lines: list[tuple[str, int, bool]] = []
    pieces: list[str] = []
    unlinked = main = at = 0
    in_link = False
    skipped, depth, begun = "", 0, 0  # secondary element being passed over, how deep it nests, where it began
    closed: dict[str, set[int]] = {}
    forms: list[list[int]] = []  # the open form's first line and its visible controls
    endless: set[str] = set()  # elements without text of the page that do not end
    tags = _Tags(page)

    def left_open() -> bool:
        if skipped in TEASING and skipped not in closed:
            closed[skipped] = _closed(page, skipped)
        return begun not in closed.get(skipped, ())

    def end_line() -> None:
        nonlocal unlinked
        lines.append((" ".join(html.unescape("".join(pieces)).split()), unlinked, main > 0))
        pieces.clear()
        unlinked = 0

    def end_form() -> None:
        """Empty the lines of a form, unless it wraps a text."""
        end_line()
        first, controls = forms.pop()
        size = sum(characters for _, characters, _ in lines[first:])
        if size < max(SENTENCE, FORM_TEXT * controls):
            lines[first:] = [("", 0, False)] * (len(lines) - first)

    def add(text: str) -> None:
        nonlocal unlinked
        if text and not skipped:
            pieces.append(text)
            if not in_link:
                unlinked += len(html.unescape(text).strip(SEPARATORS))

    while tag := tags.after(at):
        start, end, closing, name, attributes = tag
        add(page[at:start])
        at = end
        if not name:
            continue
        if forms and not closing and (name in ("select", "textarea", "button") or name == "input" and "hidden" not in attributes.lower()):
            forms[-1][1] += 1
        if name in RAW and not closing and not attributes.endswith("/"):
            if name not in endless:
                close = re.compile(rf"</{re.escape(name)}\s*>" + ("|(?=<body)" if name == "head" else ""), re.I).search(page, at)
                at = close.end() if close else (at if name == "head" else len(page))
                if not close:
                    endless.add(name)
            continue
        if skipped:
            if name == skipped:
                depth += -1 if closing else 1
            if depth == 0 or (name in MAIN and not closing and not main and left_open()):
                skipped = ""  # closed, or left open before the article began
            if skipped or name not in MAIN:
                continue
        if name == "a":
            in_link = not closing
        if name not in INLINE:
            end_line()
        if name == "form":
            if closing and forms:
                end_form()
            elif not closing and not forms:  # forms do not nest
                forms.append([len(lines), 0])
        elif name in MAIN:
            main = max(0, main + (-1 if closing else 1))
        elif not closing and name not in VOID and _secondary(name, attributes, main > 0):
            end_line()
            lines.append(("", 0, False))
            skipped, depth, begun, in_link = name, 1, at, False
    add(page[at:])
    end_line()
    if forms:
        end_form()
    return lines


def _outermost(lines: list[tuple[str, int, bool]], weight: np.ndarray, edge: int, step: int) -> int:
    """The last line with text from ``edge`` on in the direction of ``step``, up to a menu."""
    links, at = 0, edge + step
    while 0 <= at < len(lines) and links < MENU_LINES:
        if weight[at]:
            edge, links = at, 0
        elif lines[at][0]:
            links += 1
        at += step
    return edge


def main_text(page: str) -> str:
    """The page's main text, its blocks joined by single spaces."""
    lines = page_lines(page)
    weight = np.array([len(text) * ARTICLE_WEIGHT if in_main else unlinked for text, unlinked, in_main in lines])
    sums = np.convolve(weight, np.ones(WINDOW_LINES, np.int64))  # one window for each line and its predecessors
    high = np.flatnonzero(sums >= max(1, min(SENTENCE, sums.max())))
    if not len(high):
        return ""
    flat = np.flatnonzero(np.concatenate(([True], sums == 0, [True]))) - 1
    surge = flat[flat < high[0]].max() + 1
    dive = flat[flat > high[-1]].min()
    first = _outermost(lines, weight, surge, -1)
    last = _outermost(lines, weight, dive - WINDOW_LINES, 1)
    return " ".join(text for text, _, _ in lines[first:last + 1] if text)


@F.pandas_udf(T.StringType())
def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with the columns ``text`` and ``n_chars``."""
    python_tasks(pages.sparkSession)
    return pages.withColumn("text", _main_texts(text_or_empty(html_col))).withColumn(
        "n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", "n_chars")
