"""Main text of web pages by the distribution of text over lines.

A page is stripped of markup into lines, one for each block.  The lengths of
lines are summed over a sliding window: where the sums surge, the article
begins, and where they dive to nothing, it ends.  Elements and their names only
weight the lines.  Where the weighted sums are largest is the article's core, and
a name that holds for the core too, such as that of a frame around the whole
page, says nothing.  Other elements named like menus, adverts or comments, and
articles beside the core's, then count as having no length.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.llm.frames import map_batches, utf8

#: Lines in a window, and the characters in it from which on an article may begin.
WINDOW, SURGE = 3, 86
#: How lines count in an article element, and in an element named like something else.
IN_ARTICLE, IN_NAMED = 2, 0.25
#: Elements nested deeper count as part of the one at this depth.
DEPTH = 256

#: Elements whose content is never text of the page.
HIDDEN = "script|style|title|noscript|template|svg|math|textarea|select|iframe|object|canvas|audio|video"
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements within a line; all others begin and end one.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q rp rt "
                   "ruby s samp small span strike strong sub sup time tt u var wbr br".split())
#: Elements that end where the next of the same line begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
            "tr": {"tr"}, "option": {"option"}}
#: Elements and roles that are never part of an article, and words in names that speak against it.
ASIDE = frozenset("nav footer aside menu dialog button".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert form menu menubar".split())
ASIDE_NAMES = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies "
                        "consent gdpr notice notices sidebar menu nav navbar navigation breadcrumb breadcrumbs footer comment comments "
                        "reply replies disqus related share sharing social newsletter subscribe subscription signup login popup "
                        "modal overlay toolbar pagination pager widget".split())
MAIN_NAMES = frozenset("article main".split())

_INSIDE = r"""(?:"[^"]*+"|'[^']*+'|[^'"<>])*+"""  # never goes back, so broken markup costs no more time than other text
_MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b{_INSIDE}>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9:-]*+)({_INSIDE})>"
                     r"|</?[a-z][^<>]*+>|<[!?/][^<>]*+>", re.S | re.I)
_ATTRIBUTE = re.compile(r"([a-z-]+)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
_NAME = re.compile(r"[a-z]+")


@dataclass(frozen=True)
class Element:
    """An open element, with what it and those around it say about the lines in it."""

    name: str = ""
    aside: bool = False  # never part of an article
    article: int | None = None  # the outermost article or main element around it
    apart: frozenset[int] = frozenset()  # elements around it that are named like something else, or are articles


def opened(number: int, name: str, attributes: str, outer: Element) -> Element:
    values = {k.lower(): v.strip("\"'").lower() for k, v in _ATTRIBUTE.findall(attributes)} if attributes.strip() else {}
    names = set(_NAME.findall(f"{values.get('class', '')} {values.get('id', '')}"))
    aside = (name in ASIDE or values.get("role") in ASIDE_ROLES or values.get("aria-hidden") == "true"
             or name == "header" and outer.article is None or "display:none" in values.get("style", "").replace(" ", "")
             or bool(values or attributes.strip()) and bool(re.search(r"(^|\s)hidden(\s|/|$)", attributes)))
    named = name in ("form", "article") or name not in ("html", "body") and bool(names & ASIDE_NAMES or "header" in names and outer.article is None)
    return Element(name, outer.aside or aside, number if outer.article is None and name in MAIN_NAMES else outer.article,
                   outer.apart | {number} if named else outer.apart)


def lines(page: str) -> list[tuple[str, int, Element]]:
    """The page's lines: text, characters in links, and the element that the line is in."""
    out: list[tuple[str, int, Element]] = []
    parts: list[str] = []
    stack = [Element()]
    linked = at = number = 0

    def end_line():
        nonlocal linked
        if text := " ".join(html.unescape("".join(parts)).split()):
            out.append((text, linked, stack[-1]))
        parts.clear()
        linked = 0

    for found in _MARKUP.finditer(page):
        if found.start() > at:
            parts.append(text := page[at:found.start()])
            linked += len(text) * any(x.name == "a" for x in stack[-3:])
        at = found.end()
        closing, name, attributes = found[2], (found[3] or "").lower(), found[4]
        if not name:
            continue
        if name in VOID:
            if name == "br":
                parts.append(" ")
            elif name == "hr":
                end_line()
            continue
        inline = name in INLINE
        if not inline:
            end_line()
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), None)
            if depth is not None and not (inline and any(x.name not in INLINE for x in stack[depth:])):
                if (stack[-1].aside, stack[-1].apart) != (stack[depth - 1].aside, stack[depth - 1].apart):
                    end_line()
                del stack[depth:]
            continue
        if not inline:  # a paragraph ends where the next block begins, as do items and cells
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].name == "p" or name in ENDED_BY.get(stack[i].name, ()):
                    del stack[i:]
                    break
                if stack[i].name not in INLINE:
                    break
        number += 1
        inner = opened(number, name, attributes, stack[-1])
        if (inner.aside, inner.apart) != (stack[-1].aside, stack[-1].apart):
            end_line()
        if not attributes.endswith("/") and len(stack) < DEPTH:
            stack.append(inner)
    parts.append(page[at:])
    end_line()
    return out


def window_sums(lengths: list[float]) -> list[float]:
    return [sum(lengths[i:i + WINDOW]) for i in range(len(lengths))]


def main_text(page: str) -> str:
    """The article's blocks in page order, joined by an empty line; an empty string if there is none."""
    found = lines(page)
    plain = [0 if x.aside or x.article is None and 2 * links > len(text) else len(text) for text, links, x in found]
    weighted = [n * (1 if x.article is None else IN_ARTICLE) * IN_NAMED ** len([i for i in x.apart if i != x.article]) for n, (_, _, x) in zip(plain, found)]
    sums = window_sums(weighted)
    if not any(sums):
        return ""
    peak = sums.index(max(sums))
    place = max(range(peak, min(peak + WINDOW, len(found))), key=weighted.__getitem__)
    core = found[place][2]
    if sums[peak] < SURGE and any(i != core.article for i in core.apart):
        return ""  # a short notice, and nothing else
    lengths = [n if x.apart <= core.apart and core.article in (None, x.article) else 0 for n, (_, _, x) in zip(plain, found)]
    sums = window_sums(lengths)
    surge = SURGE if core.article is None and max(sums) >= SURGE else 1
    kept, start = [], 0
    for i in range(len(sums) + 1):
        if i == len(sums) or not sums[i]:  # a dive; what came before is kept if it had surged
            if max(sums[start:i], default=0) >= surge:
                kept += [text for (text, _, _), length in zip(found[start:i], lengths[start:i]) if length]
            start = i + 1
    return "\n\n".join(kept)


def extract_text(df: DataFrame, markup: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The ``keep`` columns, text and n_chars (code points) for every row; null pages count as empty."""
    def work(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            yield {c: batch[c] for c in keep} | {
                "text": [main_text(data.decode("utf-8", "replace")) for data in batch["_text"].to_pylist()]}

    kept = df.select(*keep, utf8(markup).alias("_text"))
    texts = map_batches(kept, ", ".join([*(f"`{c}` {t}" for c, t in kept.dtypes[:-1]), "text string"]), work)
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
