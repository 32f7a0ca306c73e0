"""Main text of web pages by the best-scoring stretch of the page.

A page is read as a sequence of words and tags. Words score positive and tags
negative; words inside an element that usually holds menus, notices or adverts are
left out and score nothing, so that an advert inside an article does not end it. One
linear scan finds the contiguous stretch with the highest sum; that is the article.
The weights and the marks of such elements come from labelled pages
(:mod:`eventmart.llm.labelled_pages`).
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from eventmart.llm.batches import with_text_columns
from eventmart.llm.labelled_pages import LABELLED_PAGES

# Comments, elements whose content is never text, and tags, whose quoted values may hold a ">". Of the elements, only a
# drawing can be closed by its own tag. What is not closed goes on to the end of the page, so no part is read twice.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?:\s[^>]*)?/>"
    r"|<(script|style|noscript|template|svg|textarea|select|button|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*+)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)",
    re.S | re.I,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
# Elements inside a line of text; every other tag ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# Elements of text, which an article has many of.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption".split())
# Class names that tell what else the page has, not what the element is.
STATE = re.compile(r"(?:^|[-_])(?:has|with|no|not|without|is)[-_]")
# Elements that hold nothing but menus and notices, however many words these have.
FURNITURE = frozenset("head title header nav aside footer label".split())
# Texts of fewer words between two tags are menu entries and the like.
PROSE_WORDS = 6
# Elements without content, which are never open.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose end tag may be left out: those that end it when they begin, unless they lie in an element named last.
PARAGRAPH_ENDS = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr main menu nav ol p pre section table ul li dt dd".split()
)
TABLE = ("table", "td", "th", "caption", "button", "object")
ENDED_BY = (
    (("p",), PARAGRAPH_ENDS, TABLE),
    (("li",), frozenset(["li"]), ("ul", "ol", "menu", *TABLE)),
    (("dt", "dd"), frozenset(["dt", "dd"]), ("dl", *TABLE)),
    (("td", "th"), frozenset("td th tr tbody thead tfoot".split()), ("table",)),
    (("tr",), frozenset("tr tbody thead tfoot".split()), ("table",)),
    (("tbody", "thead", "tfoot"), frozenset("tbody thead tfoot".split()), ("table",)),
)
ENDS = {name: [(ended, within) for ended, by, within in ENDED_BY if name in by] for _, by, _ in ENDED_BY for name in by}

TEXT_FIELDS = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])


@dataclass(frozen=True)
class Element:
    """An element of a page: the marks it is known by, and the place of the element around it."""

    name: str
    marks: tuple[str, ...]
    parent: int


@dataclass(frozen=True)
class Piece:
    """Text between two tags: the innermost element around it, and the tags and block ends before it."""

    text: str
    element: int
    tags: int
    new_block: bool


def marks_of(name: str, attributes: str) -> tuple[str, ...]:
    """What an element is known by: its name, and the words of its class, id and role."""
    named = " ".join(next(filter(None, m), "") for m in NAMED.findall(attributes)) if "=" in attributes else ""
    words = (w for given in named.lower().split() if not STATE.search(given) for w in re.findall(r"[a-z]+", given))
    return (name, *("." + w for w in words))


def pieces_of(page: str) -> tuple[list[Piece], list[Element]]:
    """The page's text in order, without comments, scripts and styles, and its elements.

    The first element stands for the page itself; every other comes after the one around it.
    """
    out: list[Piece] = []
    elements = [Element("", (), 0)]
    stack = [0]
    places: dict[str, list[int]] = defaultdict(list)  # of the open elements of each name in the stack
    at, tags, new_block = 0, 0, True

    def add(text: str) -> None:
        nonlocal tags, new_block
        if text and (not text.isspace() or not new_block):
            out.append(Piece(html.unescape(text), stack[-1], tags, new_block))
            tags, new_block = 0, False

    def last(names: Sequence[str]) -> int:
        return max((places[name][-1] for name in names if places.get(name)), default=0)

    def close(place: int) -> None:
        while len(stack) > place:
            places[elements[stack.pop()].name].pop()

    for m in MARKUP.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if page[at - 1] != ">":  # a tag that never ends is text
            at = m.start()
            break
        tags += 1
        new_block |= name not in INLINE
        if name == "br":
            add(" ")
        if m[2]:
            if places.get(name):
                close(places[name][-1])
            continue
        for ended, within in ENDS.get(name, ()):
            if last(ended) > last(within):
                close(last(ended))
        if name not in VOID and not m[4].endswith("/"):
            elements.append(Element(name, marks_of(name, m[4]), stack[-1]))
            places[name].append(len(stack))
            stack.append(len(elements) - 1)
    add(page[at:])
    return out, elements


@dataclass(frozen=True)
class PageWeights:
    """Score of a word and of a tag, and the marks of elements that are not part of an article."""

    word: float
    tag: float
    marks: frozenset[str]


def fit_weights(pages: Sequence[Sequence[tuple[str, bool]]]) -> PageWeights:
    """Learn weights from pages given as stretches of markup, each labelled as article or not.

    Marks speak against an article where they are clearly rarer around its words than
    around the rest.
    """
    inside, outside = Counter(), Counter()
    for page in pages:
        stretches = [(len(markup), label) for markup, label in page]
        whole = "".join(markup for markup, _ in page)
        for label, counts in ((True, inside), (False, outside)):
            # Blank out the words of the other stretches, keeping all tags, so that elements stay open across them.
            at, shown = 0, []
            for size, own in stretches:
                part = whole[at : at + size]
                shown.append(part if own == label else re.sub(r"(^|>)[^<]+", r"\1", part))
                at += size
            pieces, elements = pieces_of("".join(shown))
            around: list[frozenset[str]] = []
            for e in elements:
                around.append(frozenset(e.marks) | (around[e.parent] if around else frozenset()))
            for piece in pieces:
                n = len(piece.text.split())
                counts["words"] += n
                counts["tags"] += piece.tags
                counts.update({m: n for m in around[piece.element]})
    a, b = inside["words"], outside["words"]
    ratio = {m: math.log((inside[m] + 0.5) / (a + 1)) - math.log((outside[m] + 0.5) / (b + 1)) for m in outside}
    marks = frozenset(m for m, r in ratio.items() if r < -1 and m not in ("words", "tags"))
    rarer = math.log((inside["tags"] + 1) / (a + 1)) - math.log((outside["tags"] + 1) / (b + 1))
    return PageWeights(1.0, min(-0.1, rarer / 4), marks)


DEFAULT_WEIGHTS = fit_weights(LABELLED_PAGES)


def best_stretch(scores: Sequence[float]) -> tuple[int, int]:
    """First index and end of the contiguous run with the largest sum above zero; the earliest of equals, (0, 0) if none."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, s in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += s
        if total > best:
            best, found = total, (start, i + 1)
    return found


def left_out(sizes: Sequence[int], pieces: Sequence[Piece], elements: Sequence[Element], marks: frozenset[str]) -> list[bool]:
    """Whether each element is, or lies in, one that is not part of an article.

    An element around most of the page's words is its frame, whatever its class names
    say, unless the prose is outside it, as with an article that has many comments.
    """
    words = [0] * len(elements)
    for piece, n in zip(pieces, sizes):
        words[piece.element] += n
    for i in range(len(elements) - 1, 0, -1):
        words[elements[i].parent] += words[i]
    marked = [not marks.isdisjoint(e.marks) for e in elements]
    # Elements around most words lie in each other, the outer ones first.
    frames = [i for i, e in enumerate(elements) if marked[i] and 2 * words[i] > words[0] and e.name not in FURNITURE]
    apart = list(marked)
    for frame in frames:
        apart[frame] = False
    apart = with_contents(apart, elements)
    prose = [0] * len(elements)
    for piece, n in zip(pieces, sizes):
        if n >= PROSE_WORDS and not apart[piece.element]:
            prose[piece.element] += n
    for i in range(len(elements) - 1, 0, -1):
        prose[elements[i].parent] += prose[i]
    for frame in frames:
        if 10 * (prose[0] - prose[frame]) >= prose[frame]:
            break
        marked[frame] = False
    out = with_contents(marked, elements)
    # The header of an article holds its title, which belongs to the article unlike the rest.
    in_article, in_header, in_title = ([False] * len(elements) for _ in range(3))
    for i, e in enumerate(elements):
        in_article[i] = in_article[e.parent] or e.name == "article"
        in_header[i] = not out[e.parent] and in_article[i] if e.name == "header" else in_header[e.parent] and not marked[i]
        in_title[i] = in_header[i] and (in_title[e.parent] or e.name in HEADINGS)
    return [o and not title for o, title in zip(out, in_title)]


def with_contents(chosen: Sequence[bool], elements: Sequence[Element]) -> list[bool]:
    """Whether each element is chosen or lies in a chosen one."""
    out = [False] * len(elements)
    for i, e in enumerate(elements):
        out[i] = chosen[i] or out[e.parent]
    return out


def container(first: int, last: int, elements: Sequence[Element]) -> int:
    """The innermost element around both given ones that is more than a block of text; 0 if only the page or its body is."""
    while first != last:
        if first > last:
            first = elements[first].parent
        else:
            last = elements[last].parent
    while elements[first].name in TEXT_BLOCKS or elements[first].name in INLINE:
        first = elements[first].parent
    return 0 if elements[first].name in ("html", "body") else first


def main_text(page: str, weights: PageWeights = DEFAULT_WEIGHTS) -> str:
    """The article of ``page``: one line per block, white space inside a block as one space."""
    pieces, elements = pieces_of(page)
    sizes = [len(p.text.split()) for p in pieces]
    out = left_out(sizes, pieces, elements, weights.marks)
    value = [0.0 if out[p.element] else weights.word for p in pieces]
    start, end = best_stretch([v * n + weights.tag * p.tags for v, n, p in zip(value, sizes, pieces)])
    if start == end:
        return ""
    # Blocks of a word or two at either end cost more in tags than they add; they belong to the article all the same,
    # also beyond an advert if the same element holds them.
    while start and value[start - 1] > 0:
        start -= 1
    while end < len(pieces) and value[end] > 0:
        end += 1
    around = container(pieces[start].element, pieces[end - 1].element, elements)
    if around:
        within = [False] * len(elements)
        for i in range(around, len(elements)):
            within[i] = i == around or within[elements[i].parent]
        while start and within[pieces[start - 1].element]:
            start -= 1
        while end < len(pieces) and within[pieces[end].element]:
            end += 1
    blocks: list[str] = []
    apart = True
    for piece, v in zip(pieces[start:end], value[start:end]):
        apart |= piece.new_block
        if v > 0:
            if apart:
                blocks.append(piece.text)
            else:
                blocks[-1] += piece.text
            apart = False
        else:
            apart = True
    return "\n".join(filter(None, (" ".join(b.split()) for b in blocks)))


def extract_text(pages: DataFrame, weights: PageWeights = DEFAULT_WEIGHTS, markup: str = "html", keep=None) -> DataFrame:
    """Add ``text`` and ``n_chars`` to every page; a page that is NULL or has no article gets an empty text."""

    def compute(rows: list[str]) -> dict:
        texts = [main_text(page, weights) for page in rows]
        return {"text": texts, "n_chars": [len(t) for t in texts]}

    return with_text_columns(pages, compute, TEXT_FIELDS, keep, text=markup)
