"""The main text of web pages, found where text lines stand close together.

Markup is stripped into lines, one for each stretch between tags that begin or end
a block. Elements whose markup says that they aren't the article (menus, adverts,
forms, scripts, reader comments) leave empty lines. Text lengths are then summed over
a window that slides over the lines: the sum surges where the article begins and
dives where it ends, and the text between is kept.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Lines under the sliding window. So many empty lines in a row end a stretch of text.
WINDOW = 5
#: On a page that doesn't mark its article, a stretch counts if its fullest window holds this share of the page's fullest.
SURGE = 0.2

# A comment, a declaration, or a tag with its attributes; quotes count only after an equals sign.
_TAG = re.compile(
    r"""<(?:!--(?:.*?-->|.*)|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]*)))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody "
    "td tfoot th thead title tr ul".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't markup.
RAW = frozenset("script style title textarea noscript iframe noframes xmp template svg math".split())
NOT_ARTICLE = frozenset(
    "head nav menu aside footer form search dialog select button object audio video canvas datalist".split())
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar toolbar".split())
#: Words of a class or id that name something other than the article.
LABELS = frozenset(
    "ad ads advert adverts advertisement advertisements advertising sponsor sponsored sponsors promo promos promotion "
    "sidebar sidebars menu menus nav navbar navigation breadcrumb breadcrumbs footer masthead cookie cookies consent gdpr "
    "notice notices banner popup modal overlay newsletter subscribe subscription signup login comment comments disqus "
    "respond reply replies share sharing social related recommended recommendations widget widgets toolbar pagination "
    "pager search header topbar disclaimer".split())
#: Words that turn such a label into one of the article's own ("entry-header") or into a setting ("comments-open").
OWN_PARTS = frozenset("article entry post story content".split())
SHARED_LABELS = frozenset("header banner notice search".split())
SETTINGS = frozenset("open closed has no with without enabled disabled hide on off".split())
#: A start tag of the first ends an open one of the same line, which need not be closed.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}


def _labelled_other(labels: str, in_article: bool) -> bool:
    for label in labels.split():
        words = {w.lower() for w in _WORD.findall(label)}
        named = words & LABELS
        if words & OWN_PARTS or in_article:
            named -= SHARED_LABELS
        if named and not words & SETTINGS:
            return True
    return False


def _is_other(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is, by its markup, something else than the article."""
    if tag in NOT_ARTICLE or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    values = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(attributes)}
    if "hidden" in values or values.get("aria-hidden", "").lower() == "true":
        return True
    if values.get("role", "").lower() in ROLES or "display:none" in values.get("style", "").replace(" ", "").lower():
        return True
    if tag == "article" and not in_article:
        return False
    return _labelled_other(f"{values.get('class', '')} {values.get('id', '')}", in_article)


def _lines(page: str) -> list[tuple[str, int, bool]]:
    """(text, characters outside links, in an article element) of each line; empty where there is no text to keep."""
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    plain = 0
    # Open elements: (tag, other than the article, in the article, in a link).
    stack = [("", False, False, False)]
    open_tags: dict[str, int] = {}

    def end_line() -> None:
        nonlocal plain
        lines.append((" ".join("".join(parts).split()), plain, stack[-1][2]))
        parts.clear()
        plain = 0

    def add(text: str) -> None:
        nonlocal plain
        _, other, _, linked = stack[-1]
        if text and not other:
            text = html.unescape(text) if "&" in text else text
            parts.append(text)
            if not linked:
                plain += len(text.strip())

    def close(tag: str) -> None:
        while True:
            name = stack.pop()[0]
            open_tags[name] -= 1
            if name == tag:
                return

    at = 0
    while found := _TAG.search(page, at):
        add(page[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        block = tag in BLOCKS
        if block:
            end_line()
        elif tag == "br":
            parts.append(" ")
        if found[1]:
            if open_tags.get(tag):
                if not block:  # a stray end of an inline element doesn't end the blocks around it
                    near = next(name for name, *_ in reversed(stack) if name == tag or name in BLOCKS)
                    if near != tag:
                        continue
                close(tag)
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*+[^>]*+>?", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in EMPTY:
            continue
        # A paragraph ends where the next block begins, even with inline elements still open in it.
        if block and open_tags.get("p") and next(name for name, *_ in reversed(stack) if name in BLOCKS) == "p":
            close("p")
        if stack[-1][0] in CLOSED_BY.get(tag, ()):
            close(stack[-1][0])
        _, other, in_article, linked = stack[-1]
        stack.append((tag, other or _is_other(tag, found[3], in_article), in_article or tag == "article",
                      linked or tag == "a"))
        open_tags[tag] = open_tags.get(tag, 0) + 1
    add(page[at:])
    end_line()
    return lines


def _stretches(weights: list[int]) -> list[tuple[int, int, int]]:
    """(first line, line after the last, fullest window) between each surge from empty windows and the next dive to them."""
    found = []
    start = last = None
    for i, weight in enumerate([*weights, *[0] * WINDOW]):
        if weight:
            start, last = i if start is None else start, i
        elif start is not None and i - last >= WINDOW:
            found.append((start, last + 1, max(sum(weights[k:k + WINDOW]) for k in range(start, last + 1))))
            start = None
    return found


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in page order, one a line, white space within each turned into single spaces.

    Where the page has article elements, text outside them weighs nothing and every
    stretch within them is kept, however short. Elsewhere text in links weighs nothing,
    and stretches far thinner than the fullest one are left out. A null or empty page,
    or one without such text, gives an empty text. Text without markup is all article.
    """
    lines = _lines(page or "")
    marked = any(text and inside for text, _, inside in lines)
    weights = [(len(text) if inside else 0) if marked else min(len(text), plain) for text, plain, inside in lines]
    stretches = _stretches(weights)
    least = 0 if marked else SURGE * max((fullest for *_, fullest in stretches), default=0)
    return "\n".join(
        text for start, end, fullest in stretches if fullest >= least
        for (text, _, inside) in lines[start:end] if text and (inside or not marked)
    )


@F.pandas_udf(T.StringType())
def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text, na_action=None)


def extract_main_text(pages: DataFrame, markup: str = "html") -> DataFrame:
    """The pages without their markup, but with ``text``, the article, and ``n_chars``, its code points.

    Every row gives one row, repeated ones too. Other columns are kept; columns
    already called text or n_chars are replaced.
    """
    return pages.withColumn("text", _main_texts(markup)).drop(*{markup} - {"text"}).withColumn(
        "n_chars", F.length("text").cast("long"))
