"""Main text of web pages by the distribution of text over lines.

Markup is stripped to one line for each block. Menus, forms, adverts and
comments leave lines without text, so sums over a sliding window of lines surge
where the article begins and dive where it ends. What lies between is kept.

``article`` and ``main`` elements only add weight, since pages also use them for
teaser cards. Each is held against the fullest window of the page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

WINDOW = 3
# Characters in a window that an article begins with.
SURGE = 80
# A part of the page counts if its fullest window has this share of the page's fullest.
LEAST_MARKED, LEAST_OTHER = 1 / 4, 1 / 2

_RAW = "script|style|noscript|template|textarea|iframe|svg|title|select|object|canvas|annotation"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[a-z/!?][^>]*(?:>|\Z)",
    re.S | re.I)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr "
                    "math semantics mfrac mi mn mo mover mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext munder munderover".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ASIDE = frozenset("nav aside footer form button dialog menu".split())
_BODY = frozenset(("article", "main"))
# Whether a main element holds a line, and the number of the outermost article that does, or 0.
Part = tuple[bool, int]
_NAMES = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
# Names, of a class, id or role, that mark what is not the article. Those of the
# first list also do so behind another word, as in "reader-comments"; those of
# the second only alone or in front, so that "market-share" is part of a text.
_OTHER = re.compile(
    r"(?<![a-z])(?:(?:ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?|complementary|contentinfo|"
    r"cookies?|disqus|gdpr|login|nav|navbar|navigation|newsletter|pagination|popup|sidebar|signup|toolbar|widget)(?![a-z])|"
    r"(?<![a-z][-_])(?:consent|menu|modal|notices?|promo|promoted|recommended|related|replies|reply|respond|search|share|"
    r"sharing|skip|social|sponsor|sponsored|subscribe)(?![a-z]))", re.I)
# The id of a heading is made from its text.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that need no end tag: what begins next to them ends them, and so does the end of what holds them.
_ROWS = frozenset("tr tbody thead tfoot".split())
_NEXT = {"li": frozenset(("li",)), "dt": frozenset(("dt", "dd")), "dd": frozenset(("dt", "dd")),
         "tr": _ROWS, "td": _ROWS | {"td", "th"}, "th": _ROWS | {"td", "th"}}
_HOLDERS = frozenset("ul ol dl table".split())
# These mark the page's own head and foot, but may also name parts of an article.
_FRAME = re.compile(r"(?<![a-z])(?:header|footer|masthead|copyright)(?![a-z])", re.I)


def _ends(skipped: str, tag: str, close: str, held: int) -> bool:
    """Whether ``tag`` ends the element ``skipped`` in place of its end tag.

    ``held`` counts the lists and tables that are open inside the element.
    """
    if skipped == "p":
        return tag != "p" and tag not in _INLINE and (tag == "hr" or tag not in _VOID) or tag == "p" and not close
    return skipped in _NEXT and not held and (tag in _HOLDERS | _ROWS if close else tag in _NEXT[skipped]) and not (close and tag == skipped)


def _lines(html: str) -> list[tuple[str, int, Part]]:
    """Each block's text, its size and the part of the page it is in.

    The size is the characters outside links; in an article or main element,
    where links belong to the text, it is all characters.
    """
    lines: list[tuple[str, int, Part]] = []
    parts: list[str] = []
    within = dict.fromkeys(_BODY, 0)
    linked = inside = links = depth = held = at = articles = 0
    skipped = ""

    def end_line() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            part = within["main"] > 0, articles if within["article"] else 0
            lines.append((text, len(text) if inside else max(0, len(text) - linked), part))
        parts.clear()
        linked = 0

    for match in _MARKUP.finditer(html):
        text = html[at: match.start()]
        at = match.end()
        if text and not skipped:
            parts.append(text)
            linked += len(text) if links else 0
        tag, close = (match["tag"] or "").lower(), match["close"]
        if skipped and tag and _ends(skipped, tag, close, held):
            skipped = ""
        elif skipped:
            held += (-1 if close else 1) * (tag in _HOLDERS)
            if tag == skipped:
                depth += -1 if close else 1
                skipped = skipped if depth else ""
            continue
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag not in _INLINE:
            end_line()
        if tag in _VOID:
            continue
        if tag == "a":
            links = 0 if close else 1
        elif tag in _BODY and close:
            within[tag] = max(0, within[tag] - 1)
            inside = sum(within.values())
        if close:
            continue
        attributes = match["attributes"]
        names = " ".join(_NAMES.findall(attributes)) if attributes and tag not in _HEADINGS else ""
        other = names and tag not in ("html", "body") and (_OTHER.search(names) or not inside and _FRAME.search(names))
        if tag in _ASIDE or tag == "header" and not inside or other or attributes and _HIDDEN.search(attributes):
            end_line()
            skipped, depth, held = tag, 1, 0
            if not inside:
                lines.append(("", 0, (False, 0)))
        elif tag in _BODY:
            articles += tag == "article" and not within[tag]
            within[tag] += 1
            inside += 1
    if not skipped:
        parts.append(html[at:])
    end_line()
    return lines


def _window_sums(sizes: list[int]) -> list[int]:
    return [sum(sizes[k: k + WINDOW]) for k in range(len(sizes))]


def _without_thin_parts(lines: list[tuple[str, int, Part]]) -> list[tuple[str, int]]:
    """Texts and sizes of the lines; those of parts far thinner than the fullest are empty."""
    sizes: dict[Part, list[int]] = {}
    for _, size, part in lines:
        sizes.setdefault(part, []).append(size)
    fullest = {part: max(_window_sums(own)) for part, own in sizes.items()}
    most = max(fullest.values(), default=0)
    # Headings and leads often stand in the main element, before the article.
    if (True, 0) in fullest:
        fullest[True, 0] = max(full for (in_main, _), full in fullest.items() if in_main)
    kept = {part for part, full in fullest.items() if full >= most * (LEAST_MARKED if any(part) else LEAST_OTHER)}
    return [(text, size) if part in kept else ("", 0) for text, size, part in lines]


def main_text(html: str | None) -> str:
    """The article's blocks, joined by blank lines; empty if there is none.

    Text begins where a window of ``WINDOW`` lines holds ``SURGE`` characters,
    and goes on until a window holds none. If no window does, the fullest
    stretch is taken. An ``article`` or ``main`` element is left out if it is
    thin beside the rest of the page, and so is the rest beside a full one.
    """
    lines = _without_thin_parts(_lines(html or ""))
    sizes = [size for _, size in lines]
    sums = _window_sums(sizes)
    stretches, first = [], None
    for k, total in enumerate([*sums, 0]):
        if total and first is None:
            first = k
        elif not total and first is not None:
            stretches.append((max(sums[first:k]), first, k))
            first = None
    if not stretches:
        return ""
    least = min(SURGE, max(stretches)[0])
    kept = []
    for most, lo, hi in stretches:
        if most >= least:
            full = [k for k in range(lo, hi) if sizes[k]]
            kept += [text for text, _ in lines[full[0]: full[-1] + 1] if text]
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the main text of ``html`` as ``text``; an earlier ``text`` is replaced.

    The whole page is read. A NULL or empty page, and one without an article,
    has an empty text. Character references are decoded and white space within
    a block becomes one space.
    """
    pages = pages.drop("text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(texts, pa.string())], names=names)

    rest = [c for c in pages.columns if c != "html"]
    names = [*rest, "text"]
    schema = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in rest)
    return pages.select("html", *rest).mapInArrow(extract, f"{schema}, text string")
