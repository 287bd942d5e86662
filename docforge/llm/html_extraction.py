"""Main text of web pages by block rules in two passes.

A page is cut into blocks at its block-level tags.  The first pass decides what it can:
boilerplate containers (menus, footers, adverts, comments and the like) and, outside an article,
link density mark a block as bad; an article container, or length with a high density of stop
words, as good.  Where a page has hardly any stop words, its language is none of those listed, and
length decides alone.  Short or otherwise ambiguous blocks then inherit the label of the nearest
decided block; on a page without any good block they are its text.

Names of classes often say what a page has, not what a container is.  So a class must name
boilerplate as a whole, and a container that holds most of the page's text is no boilerplate.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.sources.tables import table

#: Frequent words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from has have he in is it not of on or that the their this to was were which with you
    aber auf aus das dem den der des die ein eine einen er es für ich im ist mit nicht sich sie und von wir zu
    au aux ce dans du elle est et il je la le les mais ne nous ou par pas pour que qui se sur un une vous
    al como con del el en las lo los más no para pero por su una y
""".split())

#: Shortest text, in characters, that its stop words can decide; densities that decide.
LEAST_LENGTH, STOP_DENSITY, LINK_DENSITY = 70, 0.25, 0.33

#: Share of stop words below which a page is in another language.
LISTED_DENSITY = 0.05

#: A letter of scripts that write a word with one or two of them.
DENSE_LETTER = re.compile("[\u2e80-\u9fff\uac00-\ud7af\uf900-\ufaff]")

#: Elements whose content is never text of the page: to the end of the page if they are not closed,
#: only if they are closed, or up to the next block at most.
RAW = frozenset("script style title textarea iframe".split())
CLOSED = frozenset("noscript template object".split())
INLINE = frozenset("select button svg".split())
#: Elements that hold something other than the article.
BOILERPLATE = frozenset("nav footer aside form menu dialog".split())
CONTAINERS = frozenset("""
    address article aside blockquote body center details dialog div dl fieldset figure footer form header html main menu nav ol
    section table tbody td th thead tr ul
""".split())
BREAKS = CONTAINERS | frozenset("caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr li p pre summary".split())

#: Elements that hold the page or its article, whatever their attributes say.
UNMARKED = frozenset("html body main article".split())

#: Words of a class, id or role that name boilerplate; the second kind follows an article.
MARKED = re.compile(r"""ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|
    sidebar|complementary|menu|nav\w*|breadcrumbs?|pagination|share|sharing|social|newsletter|subscribe|signup|login|search|widget""", re.X)
TRAILING = re.compile(r"comments?|disqus|replies|footer|related|recommend\w*")
#: Words that may stand beside these in one name, as in "site-footer" but not in "has-footer".
BESIDE = frozenset("""
    also area article articles bar block blog body bottom box btn button buttons center col column container desktop entry fixed
    float form global google group head header holder icon icons inline inner item items latest left like link links list lower
    main may mobile more outer page pane panel policy popular post posts primary right row secondary section side site slot sticky
    stories story text thread title tools top unit upper widgets wrap wrapper you
""".split())
HIDDEN_ENDS = {
    **{name: re.compile(rf"</{name}\b[^>]*>", re.I) for name in RAW | CLOSED},
    **{name: re.compile(rf"</{name}\b[^>]*>|(?=</?(?:{name}|{'|'.join(sorted(BREAKS))})\b)", re.I) for name in INLINE},
}
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""", re.S)


class Block(NamedTuple):
    text: str
    linked: int
    decided: bool | None


class _Container(NamedTuple):
    """An opened element, the number of the one around it, and what its tag says."""
    name: str
    outer: int
    bad: bool
    marked: bool
    trailing: bool


def _named(attributes: str) -> tuple[bool, bool]:
    """Whether a class, id or role names boilerplate, and such as follows an article."""
    marked = trailing = False
    for value in NAMED.findall(attributes):
        for name in value.lower().strip("\"'").split():
            parts = [x for x in re.split(r"[\W\d_]+", name) if x]
            after = [x for x in parts if TRAILING.fullmatch(x)]
            own = [x for x in parts if MARKED.fullmatch(x)] or "side bar" in " ".join(parts)
            if (after or own) and all(x in BESIDE or TRAILING.fullmatch(x) or MARKED.fullmatch(x) for x in parts):
                marked, trailing = True, trailing or bool(after)
    return marked, trailing


def _stop_words(text: str) -> tuple[int, int]:
    """Stop words and all words of a text."""
    words = re.findall(r"\w+", text.lower())
    return sum(w in STOP_WORDS for w in words), len(words)


def _decide(text: str, linked: int, bad: bool, article: bool, listed: bool) -> bool | None:
    if bad:
        return False
    if article:
        return True
    if linked > LINK_DENSITY * len(text):
        return False
    if listed and len(text) >= LEAST_LENGTH:
        stops, words = _stop_words(text)
        return True if stops >= STOP_DENSITY * words else None
    if not listed and len(text) + 2 * len(DENSE_LETTER.findall(text)) >= LEAST_LENGTH:
        return True
    return None


def _decided(found: list[tuple[str, int, int]], containers: list[_Container]) -> list[Block]:
    """The first pass over blocks of ``(text, linked, container)``."""
    held = [0] * len(containers)
    for text, linked, container in found:
        held[container] += max(0, len(text) - linked)
    most = sum(held) / 2
    for i in range(len(containers) - 1, 0, -1):
        # An article counts by itself, so it needs no container around it to be good.
        if containers[i].name not in ("article", "main"):
            held[containers[i].outer] += held[i]
    # Of each container: whether it is bad, in an article, and in something that follows an article.
    labels = [(False, False, False)]
    page: list[Block] = []
    good = False
    counts = [_stop_words(text) for text, _, _ in found]
    listed = sum(stops for stops, _ in counts) >= LISTED_DENSITY * sum(words for _, words in counts)
    for text, linked, container in found:
        while len(labels) <= container:
            c = containers[len(labels)]
            outer_bad, in_article, follows = labels[c.outer]
            main = c.name in ("article", "main")
            after = c.trailing and good
            bad = c.bad or c.name == "header" and not in_article or c.marked and (after or held[len(labels)] <= most)
            # An article that begins inside an unclosed advert or a form around the page still counts.
            inherited = outer_bad and (follows or in_article or not main)
            labels.append((bad or inherited, main or in_article, after or follows))
        page.append(Block(text, linked, _decide(text, linked, *labels[container][:2], listed)))
        good = good or page[-1].decided is True
    return page


def blocks(html: str) -> list[Block]:
    """The page's blocks of text, with what the first pass decides on each."""
    found: list[tuple[str, int, int]] = []
    containers = [_Container("", 0, False, False, False)]
    stack = [0]
    opened: dict[str, list[int]] = {}
    unclosed: set[str] = set()
    pieces: list[str] = []
    linked = at = 0
    link = False

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            found.append((text, linked, stack[-1]))
        pieces.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        pieces.append(piece)
        if link:
            linked += len(" ".join(unescape(piece).split()))

    while tag := TAG.search(html, at):
        if tag.start() > at:
            add(html[at : tag.start()])
        at = tag.end()
        closing, name, attributes = tag.group(1, 2, 3) if tag.group(2) else tag.group(4, 5, 6)
        if not name:
            continue
        name = name.lower()
        if name in HIDDEN_ENDS:
            if not closing and not attributes.endswith("/") and name not in unclosed:
                if end := HIDDEN_ENDS[name].search(html, at):
                    at = end.end()
                elif name in CLOSED:
                    unclosed.add(name)
                else:
                    at = len(html)
        elif name == "a":
            link = not closing
        elif name == "br":
            add(" ")
        elif name in BREAKS:
            end_block()
            link = False
            if name not in CONTAINERS:
                continue
            if closing:
                if places := opened.get(name):
                    for _ in range(len(stack) - places[-1]):
                        opened[containers[stack.pop()].name].pop()
                continue
            marked, trailing = (False, False) if name in UNMARKED else _named(attributes)
            # A form may be put around the whole page.
            containers.append(_Container(name, stack[-1], name in BOILERPLATE and name != "form", marked or name == "form", trailing))
            opened.setdefault(name, []).append(len(stack))
            stack.append(len(containers) - 1)
    if at < len(html):
        add(html[at:])
    end_block()
    return _decided(found, containers)


def main_text(html: str | None) -> str:
    """The text of the good blocks in page order, one a line; empty if there is none."""
    page = blocks(html or "")
    decided = [i for i, block in enumerate(page) if block.decided is not None]
    some = any(block.decided for block in page)
    kept, after = [], 0
    for i, block in enumerate(page):
        while after < len(decided) and decided[after] < i:
            after += 1
        good = block.decided
        if good is None and not some:
            good = True
        elif good is None:
            near = decided[max(0, after - 1) : after + 1]
            closest = min((abs(j - i) for j in near), default=0)
            good = any(page[j].decided for j in near if abs(j - i) == closest)
        if good:
            kept.append(block.text)
    return "\n".join(kept)


def extract_text(html: Column) -> Column:
    """Main text of each page; a null page has an empty one.

    Every row is judged by itself, so repeated rows get equal texts, and an empty table stays empty.
    """
    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(x) for x in pages], dtype="object")

    return extracted(html)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, base_dir, "pages").select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))
