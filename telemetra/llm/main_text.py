"""Main text of web pages by tag-path ratios.

Text nodes that lie on the same path of tags, from the root to their block,
play the same part in a page: paragraphs of an article share one path, menu
entries another. For each path the length of its text and its punctuation are
summed and divided by its number of nodes. The two ratios are smoothed along
the page, multiplied and compared with a threshold. The blocks that pass mark
the part of the page that holds the article; of this part all blocks are kept,
short ones too, except for elements that are never article text. Blocks that
are nothing but links have paths of their own, which have to pass in there too,
so menus go whatever they are called. Elements whose names speak of another part
are left out too, unless the article lies in them.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A comment, a declaration, or a tag with its attributes; an unclosed one runs to the end.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"""
                   r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements whose content isn't text of the page.
RAW = frozenset("script style noscript template textarea title svg math iframe object".split())
#: Elements that never hold article text.
BOILERPLATE = frozenset("nav footer aside form button select dialog menu head".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand within a line of text; all others begin a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark "
                   "q rp rt ruby s samp small span strike strong sub sup time tt u var".split())
#: An opening tag of these ends an open element of the same group.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Words in a class, id or role that mark parts other than the article.
OTHER_PARTS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices pager "
    "pagination popup promo promoted promotion related replies respond share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split())
#: Words before one of those that tell what an element holds or lacks, not what it is.
HOLDING = frozenset("no without with has".split())

SMOOTHING = np.array([0.25, 0.5, 0.25])
#: A block marks the article if its smoothed ratio is at least this share of the largest.
THRESHOLD = 0.25


@dataclass(eq=False)
class Element:
    tag: str
    parent: Element | None = None
    path: str = ""
    skipped: bool = False
    depth: int = 0
    #: The nearest element around the text, itself included, that is named like another part.
    part: Element | None = None
    #: The nearest inline element, itself included, and the plain ones of its tag open inside it.
    inline: Element | None = None
    nested: int = 0


@dataclass(eq=False)
class Block:
    element: Element
    parts: list[str] = field(default_factory=list)
    text: str = ""
    #: Whether text stands in it outside links.
    plain: bool = False

    @property
    def path(self) -> str:
        return self.element.path if self.plain else f"{self.element.path}/a"


def _marks_other_part(attributes: str) -> bool:
    for match in ATTRIBUTE.finditer(attributes):
        value = next(x for x in match.groups() if x is not None)
        names = re.split(r"[^a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", value).lower())
        if any(name in OTHER_PARTS and before not in HOLDING
               for before, name in zip(["", *names], names, strict=False)):
            return True
    return False


def _open_inline(here: Element, tag: str) -> Element | None:
    """The innermost open inline element of a tag."""
    found = here.inline
    while found and found.tag != tag:
        found = found.parent.inline
    return found


def parse_blocks(page: str) -> list[Block]:
    """Blocks of text in page order, each with the element it stands in.

    Inline elements belong to their block and not to its path, so unclosed
    ones do no harm; only those named like another part are elements of their
    own. Broken pages are read as far as their tags make sense.
    """
    root = Element("")
    here, blocks, block = root, [], Block(root)
    at, linked = 0, False
    while True:
        token = TOKEN.search(page, at)
        text = page[at:token.start() if token else len(page)]
        block.parts.append(text)
        block.plain = block.plain or not linked and not text.isspace() and text != ""
        if not token:
            break
        at = token.end()
        closing, tag = token[1], (token[2] or "").lower()
        if not tag:
            continue
        if tag == "a":
            linked = not closing
        marked = not closing and _marks_other_part(token[3])
        if tag in INLINE and not marked:
            around = _open_inline(here, tag)
            if not around:
                continue
            if not closing or around.nested:
                around.nested += -1 if closing else 1
                continue
        if tag == "br" or tag in VOID:
            block.parts.append(" ")
            continue
        if tag in RAW and not closing:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if closing:
            to = here
            while to.parent and to.tag != tag:
                to = to.parent
            if not to.parent:
                continue  # closes nothing that is open
            here = to.parent
        else:
            if here.tag == "p" and tag not in INLINE:
                here = here.parent or root
            if here.tag in CLOSES.get(tag, ()):
                here = here.parent or root
            inside = here.path.split("/")
            skipped = (here.skipped or tag in BOILERPLATE
                       or tag == "header" and "article" not in inside and "main" not in inside)
            here = Element(tag, here, f"{here.path}/{tag}", skipped, here.depth + 1, here.part, here.inline)
            if marked and tag not in ("html", "body", "main", "article"):
                here.part = here
            if tag in INLINE:
                here.inline = here
        blocks.append(block)
        block = Block(here)
    blocks.append(block)
    for x in blocks:
        x.text = " ".join(html.unescape("".join(x.parts)).split())
    return [x for x in blocks if x.text and not x.element.skipped]


def path_ratios(blocks: list[Block], weighed: bool = True) -> np.ndarray:
    """The fused ratio of each block's path, smoothed along the page.

    ``weighed`` ratios are multiplied by the path's whole length: many long
    blocks then weigh more than a single one.
    """
    length, marks, nodes = defaultdict(int), defaultdict(int), defaultdict(int)
    paths = [x.path for x in blocks]
    for x, path in zip(blocks, paths, strict=True):
        length[path] += len(x.text)
        marks[path] += len(re.findall(r"[.,;:!?、。，]", x.text))
        nodes[path] += 1
    fused = []
    for values in (length, marks):
        ratio = np.array([values[p] / nodes[p] for p in paths]) + 1.0
        padded = np.pad(ratio, 1, mode="edge")
        fused.append(np.convolve(padded, SMOOTHING, mode="valid"))
    return fused[0] * fused[1] * (np.array([length[p] for p in paths]) if weighed else 1)


def _without_other_parts(blocks: list[Block]) -> list[Block]:
    """Leaves out the parts that are named like another one, except for those around the article.

    Each part is weighed by its own text, so that many comments don't outweigh
    an article. The outermost one whose best ratio passes the threshold holds it.
    """
    parts = defaultdict(list)
    for x in blocks:
        parts[x.element.part].append(x)
    if parts.keys() <= {None}:
        return blocks
    best = {part: path_ratios(held).max() for part, held in parts.items()}

    def around(part: Element | None) -> list[Element | None]:
        found = [part]
        while found[-1]:
            found.append(found[-1].parent.part)
        return found

    passing = [around(part) for part, ratio in best.items() if ratio >= THRESHOLD * max(best.values())]
    kept = min(passing, key=lambda found: (len(found), -best[found[0]]))
    return [x for x in blocks if x.element.part in kept]


def _article(blocks: list[Block]) -> Element:
    """The part of the page that holds the blocks which pass the threshold."""
    ratios = path_ratios(blocks)
    chosen = [b.element for b, r in zip(blocks, ratios, strict=True) if r >= THRESHOLD * ratios.max()]
    # What encloses the best block and every other chosen one that isn't outside its article.
    here = blocks[int(ratios.argmax())].element
    enclosing = here
    while enclosing.parent and enclosing.tag not in ("article", "main", "body"):
        enclosing = enclosing.parent
    if enclosing.tag in ("article", "main"):
        return enclosing
    for other in chosen:
        while other is not here:
            if other.depth >= here.depth:
                other = other.parent
            else:
                here = here.parent
    # A heading stands beside the paragraphs, not among them.
    return here.parent if here.tag == "p" and here.parent else here


def main_text(page: str | None) -> str:
    """The article's text: blocks joined by spaces; empty for null or a page without text."""
    blocks = _without_other_parts(parse_blocks(page or ""))
    if not blocks:
        return ""
    article = _article(blocks)
    kept = []
    for x in blocks:
        element = x.element
        while element.depth > article.depth:
            element = element.parent
        if element is article:
            kept.append(x)
    ratios = path_ratios(kept, weighed=False)
    return " ".join(x.text for x, ratio in zip(kept, ratios, strict=True)
                    if x.plain or ratio >= THRESHOLD * ratios.max())


def _texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for pages in batches:
        yield pd.Series([main_text(p) for p in pages], index=pages.index, dtype=object)


def extract_main_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Adds ``text``, the main text of each page; never null, empty where there is none.

    Character references are decoded and white space inside a block becomes
    one space. A column named ``text`` is replaced.
    """
    return pages.withColumn("text", F.pandas_udf(_texts, "string")(F.col(column)))
