"""The lines of text of an HTML page, each with the part of the page it stands in.

What counts as a menu, advert or comment comes from the page's own markup: the
elements that HTML has for such parts, and the words that sites name them with.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

# What a line belongs to.  PAGE: no known part; MAIN, ARTICLE: the content; PROSE: running text of an article; TITLES: a header of
# which only headings count; FRAME: not content, unless a main part or an article lies inside; NOISE: never content.
PAGE, MAIN, ARTICLE, PROSE, TITLES, FRAME, NOISE = range(7)

NAME = r"[a-zA-Z][^\s/>]*+"
# A comment, a tag with its attributes (a > inside a quoted value does not end it), or a declaration.
MARKUP = re.compile(rf"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|(?P<end>/?)(?P<name>{NAME})(?P<attributes>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)|[!?/][^>]*+(?:>|\Z))", re.S)
ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.S)
TELLING = re.compile(r"\b(?:class|id|role|hidden|style|itemprop)\b", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup, and never part of the text.
RAW = frozenset("script style title textarea iframe noembed noframes xmp".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header "
    "hgroup hr html legend li main menu nav ol optgroup option p pre search section summary table tbody tfoot thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that authors write, while sites build their own parts of an article from lists and plain blocks.
WRITTEN = HEADINGS | frozenset("p blockquote pre table dl figure".split())
# An open element of the first kind ends where the next one begins, but not outside the second.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
# An end tag does not reach beyond these.
SCOPES = frozenset("table td th caption template object html".split())

PARTS = dict.fromkeys("nav aside footer noscript template svg math select button dialog menu object audio video canvas datalist search".split(), NOISE) | {"form": FRAME, "main": MAIN}
ROLES = dict.fromkeys("navigation banner contentinfo complementary search dialog alertdialog menu menubar toolbar".split(), NOISE) | {"form": FRAME, "main": MAIN, "article": ARTICLE}
COMMENTS = frozenset("comment comments disqus respond replies".split())
NOT_CONTENT = frozenset(
    "ad ads adsense advert advertisement advertising advertorial banner breadcrumb breadcrumbs consent cookie cookies footer gdpr menu modal nav navbar navigation "
    "newsletter notice notices notification pagination pager popup promo promotion related share sharing sidebar skip social sponsor sponsored subscribe subscription toolbar".split()
)
# Such names describe the layout around an element: has-sidebar, content-with-ads.
ABOUT_OTHERS = frozenset("free has no with without".split())


@dataclass
class Element:
    name: str
    part: int
    written: bool


def named_part(attributes: str) -> int | None:
    """What the attributes of an element say about its part of the page."""
    values = {a.lower(): html.unescape(x or y or z) for a, x, y, z in ATTRIBUTE.findall(attributes)}
    if "hidden" in values or re.search(r"display\s*:\s*none", values.get("style", ""), re.I):
        return NOISE
    if values.get("itemprop") == "articleBody":
        return ARTICLE
    if values.get("role", "").lower() in ROLES:
        return ROLES[values["role"].lower()]
    for name in f"{values.get('class', '')} {values.get('id', '')}".split():
        words = {w.lower() for w in WORD.findall(name)}
        if words & ABOUT_OTHERS:
            continue
        if words & COMMENTS:
            return NOISE
        if words & NOT_CONTENT:
            return FRAME
        if "header" in words:
            return TITLES
    return None


def part_of(name: str, attributes: str, parents: list[Element]) -> int:
    """The part of the page that an element is, given those it lies in."""
    around = parents[-1].part if parents else PAGE
    if around == NOISE:
        return NOISE
    own = PARTS.get(name)
    told = named_part(attributes) if TELLING.search(attributes) else None
    if name in ("html", "body"):
        return around
    if name == "article" or told == ARTICLE and name != "main":
        # An article inside an article is a comment on it.
        return NOISE if told == NOISE or name == "article" and any(e.name == "article" for e in parents) else ARTICLE
    if name == "main" or told == MAIN:
        return around if around == ARTICLE else MAIN
    if own is not None or told in (NOISE, FRAME):
        return NOISE if NOISE in (own, told) else FRAME
    if around == FRAME:
        return FRAME
    if name == "header" or told == TITLES:
        return TITLES if around in (ARTICLE, TITLES) else FRAME
    if around == TITLES and name in HEADINGS:
        return ARTICLE
    return around


def close(parents: list[Element], names: set[str], scope: frozenset[str] | set[str]) -> None:
    """Ends the innermost open element of one of the names, and all inside it, unless it lies beyond the scope."""
    for k in range(len(parents) - 1, -1, -1):
        if parents[k].name in names:
            del parents[k:]
            return
        if parents[k].name in scope:
            return


def page_lines(page: str) -> list[tuple[int, str]]:
    """(part, text) of every block of text that is or may be content, in page order.

    References are decoded, and white space inside a block is one space.  Cells
    of a table row and lines parted by ``<br>`` belong to one block.  Markup
    that breaks off is read as far as it goes.
    """
    lines: list[tuple[int, str]] = []
    parents: list[Element] = []
    pieces: list[str] = []
    part, at = PAGE, 0

    def end_block() -> None:
        if pieces:
            text = " ".join("".join(pieces).split())
            if text:
                lines.append((part, text))
            pieces.clear()

    while at < len(page):
        tag = MARKUP.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        inside = parents[-1].part if parents else PAGE
        if inside == ARTICLE and parents[-1].written:
            inside = PROSE
        if text and inside < TITLES:
            if inside != part:
                end_block()
                part = inside
            pieces.append(html.unescape(text) if "&" in text else text)
        if not tag:
            break
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name in BLOCKS:
            end_block()
        elif name in ("br", "td", "th"):
            pieces.append(" ")
        if tag["end"]:
            # The end of an inline element or a paragraph cannot end a block around it.
            close(parents, {name}, SCOPES - {name} if name in BLOCKS - {"p"} or name in SCOPES else BLOCKS | SCOPES)
        elif name in RAW:
            end = re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID and not tag["attributes"].endswith("/") or name in BLOCKS - {"hr"}:
            if name in BLOCKS:
                close(parents, {"p"}, (BLOCKS | SCOPES) - {"p"})
            if name in CLOSES:
                close(parents, *CLOSES[name])
            written = name in WRITTEN or bool(parents) and parents[-1].written
            parents.append(Element(name, part_of(name, tag["attributes"], parents), written))
    end_block()
    return lines


def common_length(a: list[int], b: list[int]) -> list[int]:
    """The length of the longest common subsequence of ``a`` with each beginning of ``b``."""
    places: dict[int, int] = {}
    for k, x in enumerate(b):
        places[x] = places.get(x, 0) | 1 << k
    full = (1 << len(b)) - 1
    row = full
    for x in a:
        hit = row & places.get(x, 0)
        row = (row + hit | row - hit) & full
    out = [0]
    for bit in bin(full + 1 | row)[:2:-1]:
        out.append(out[-1] + (bit == "0"))
    return out


def aligned(a: list[int], b: list[int]) -> list[int]:
    """The places in ``a`` of a longest common subsequence of both, in room that grows with their lengths only.

    Half of ``a`` is aligned with the beginning of ``b`` and half with the
    rest, where the two lengths add up to most.
    """
    head = 0
    while head < min(len(a), len(b)) and a[head] == b[head]:
        head += 1
    tail = 0
    while tail < min(len(a), len(b)) - head and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    known, other = set(b[head : len(b) - tail]), set(a[head : len(a) - tail])
    middle = [k for k in range(head, len(a) - tail) if a[k] in known]
    rest = [x for x in b[head : len(b) - tail] if x in other]
    out = [*range(head), *range(len(a) - tail, len(a))]
    if len(middle) == 1:
        out += middle
    elif middle:
        half = len(middle) // 2
        first, last = [a[k] for k in middle[:half]], [a[k] for k in middle[half:]]
        before, after = common_length(first, rest), common_length(last[::-1], rest[::-1])[::-1]
        cut = max(range(len(rest) + 1), key=lambda k: before[k] + after[k])
        out += [middle[k] for k in aligned(first, rest[:cut])] + [middle[half + k] for k in aligned(last, rest[cut:])]
    return sorted(out)
