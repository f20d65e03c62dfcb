"""Main text of web pages by the maximum-scoring run of words and tags.

Words score positive and tags negative, so prose stands out from menus and other markup.  One scan finds the contiguous run
with the highest sum.  The article is the ``article`` or ``main`` element around that run or, without one, the element around it,
widened as long as what else its parent holds is mostly prose.  Parts that are never article text, such as
scripts, menus, forms or comments, are skipped by their element, role or class.

The cost of a tag is learned from pages that mark their article themselves: a tag that mostly stands outside of articles
costs more.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

WORD_SCORE = 1.0
# A tag costs 1 if all its uses lie in articles and this much more if none do.
OUTSIDE_COST = 9.0
# A block is prose if it has so many words outside of links, and at least as many as in links.
MIN_PROSE_WORDS = 6
# Elements whose content is no text of the page, up to the end tag even if it looks like markup.
RAW = frozenset("script style textarea title noscript template iframe svg object annotation annotation-xml".split())
# Elements, roles and words of classes or ids for parts that don't belong to an article.
SKIPPED = frozenset("head nav footer aside form button select dialog menu".split()) | RAW
SKIPPED_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer menu modal nav navbar navigation newsletter notice notices popup promo promotion related respond share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
ARTICLE = frozenset(("article", "main"))
# Elements without content, and those that only style the text around them; all others start and end a block.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split())
# Parts of a formula, which cost nothing: they stand within a sentence.
FORMULA = frozenset(
    "math mfrac mi mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder "
    "munderover semantics".split())
INLINE |= FORMULA
# Elements of an article's text; their ids name what they are about.
TEXT_ELEMENTS = frozenset("h1 h2 h3 h4 h5 h6 p li dt dd td th".split())
# An element nested deeper takes the place of the one around it, so that broken pages take no more time than others.
MAX_DEPTH = 256
# An open element of the first kind ends where one of the others starts.
ENDED_BY = {
    "p": frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
                   "main menu nav ol p pre section table ul".split()),
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "option": frozenset(["option"]),
    "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "tr": frozenset(["tr"]),
}

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z)""", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_UNDISPLAYED = re.compile(r"display\s*:\s*none", re.IGNORECASE)
# Letters of scripts that put no blanks between words, about two to a word.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def _n_words(text: str) -> int:
    return len(text.split()) + (0 if text.isascii() else len(_UNSPACED.findall(text)) // 2)


def _skipped(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in SKIPPED or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body"):
        return False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "style" and _UNDISPLAYED.search(value)):
            return True
        if name == "role" and value.strip() in SKIPPED_ROLES:
            return True
        if name == "class" or (name == "id" and tag not in TEXT_ELEMENTS):
            words = [re.split("[-_]+", word) for word in value.split()]
            if any(SKIPPED_NAMES.intersection(("-".join(w), w[0], w[-1])) for w in words):
                return True
    return False


Part = tuple[str, str, tuple[int, ...], tuple[int, ...], bool]


def parts(html: str) -> Iterator[Part]:
    """The page as ``(tag, text, path, articles, in_link)``: a tag with empty text, or text with an empty tag.

    ``path`` numbers the open elements that can hold an article; ``articles`` has, from the outermost, how long the path is at
    each that is marked as one.  Skipped parts are left out; tags and text after a page
    breaks off count as far as they go.
    """
    # Each open element with what holds for the text in it: path, articles, in_link.
    open_tags: list[tuple] = [("", (), (), False)]
    skip_depth, number, at, n = 0, 0, 0, len(html)

    while at < n:
        m = _MARKUP.search(html, at)
        text = html[at:m.start() if m else n]
        if text and not skip_depth:
            yield "", text, *open_tags[-1][1:]
        if not m:
            return
        at, tag = max(m.end(), at + 1), (m[2] or "").lower()
        if not tag:
            continue
        if m[1]:
            places = [k for k, (name, *_) in enumerate(open_tags) if name == tag]
            if not places:
                continue
            if not skip_depth:
                yield tag, "", *open_tags[-1][1:3], False
            del open_tags[places[-1]:]
            skip_depth = skip_depth if len(open_tags) >= skip_depth else 0
            continue
        while not skip_depth and tag in ENDED_BY.get(open_tags[-1][0], ()):
            open_tags.pop()
        number += 1
        _, path, articles, in_link = open_tags[-1]
        skipped = not skip_depth and _skipped(tag, m[3], bool(articles))
        if not skip_depth and not skipped:
            yield tag, "", path, articles, False
        if tag in VOID or (m[3].endswith("/") and (tag == "svg" or tag in FORMULA)):
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else n
            continue
        if len(open_tags) > MAX_DEPTH:
            if skip_depth:
                continue
            _, path, articles, in_link = open_tags[-2]
            open_tags.pop()
        if tag not in INLINE and tag not in ENDED_BY:
            path = (*path, number)
            articles = (*articles, len(path)) if tag in ARTICLE else articles
        open_tags.append((tag, path, articles, in_link or tag == "a"))
        if skipped:
            skip_depth = len(open_tags)


def _shared(a: tuple[int, ...], b: tuple[int, ...]) -> int:
    """Number of elements that two paths have in common."""
    return next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def _widened(inside: tuple[int, ...], found: list[Part]) -> tuple[int, ...]:
    """Path of the widest element around ``inside`` to which each level adds mostly prose."""
    # Words that each wider element adds, in prose and in all.
    prose, every = [0] * (len(inside) + 1), [0] * (len(inside) + 1)
    level = n_words = n_linked = 0
    for tag, text, path, _, in_link in [*found, ("p", "", (), (), False)]:
        if tag and tag not in INLINE:
            every[level] += n_words
            if n_words - n_linked >= max(MIN_PROSE_WORDS, n_linked):
                prose[level] += n_words
            n_words = n_linked = 0
        elif text.strip():
            level = _shared(inside, path)
            n_words += _n_words(text)
            n_linked += _n_words(text) if in_link else 0
    depth = len(inside)
    while depth and 2 * prose[depth - 1] >= every[depth - 1]:
        depth -= 1
    return inside[:depth]


def main_text(html: str | None, costs: dict[str, float]) -> str:
    """The article's blocks, one on a line, with references decoded and white space made single blanks."""
    found = list(parts(html or ""))
    best = total = 0.0
    start = first = last = 0
    for k, (tag, text, *_) in enumerate(found):
        if tag not in FORMULA:
            total += WORD_SCORE * _n_words(text) if text else -costs.get(tag, 1 + OUTSIDE_COST)
        if total <= 0:
            total, start = 0.0, k + 1
        elif total > best:
            best, first, last = total, start, k
    if not best:
        return ""
    # The innermost element that holds the whole run.
    texts = [path for _, text, path, _, _ in found[first:last + 1] if text.strip()]
    inside = texts[0]
    for path in texts:
        inside = inside[:_shared(inside, path)]
    articles = next(depths for _, text, _, depths, _ in found[first:last + 1] if text.strip())
    around = max((depth for depth in articles if depth <= len(inside)), default=0)
    inside = inside[:around] if around else _widened(inside, found)
    blocks, block = [], []
    for tag, text, path, _, _ in found:
        if tag and tag not in INLINE:
            blocks.append(block)
            block = []
        elif path[:len(inside)] == inside:
            block.append(text if text else " " if tag in ("br", "img", "wbr") else "")
    blocks.append(block)
    lines = (" ".join(unescape("".join(b)).split()) for b in blocks)
    return "\n".join(line for line in lines if line)


def _count_tags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    inside: Counter[str] = Counter()
    every: Counter[str] = Counter()
    for batch in batches:
        for html in batch.column(0).to_pylist():
            found = [(tag, in_article) for tag, _, _, in_article, _ in parts(html or "") if tag in KNOWN_TAGS]
            if any(in_article for _, in_article in found):
                every.update(tag for tag, _ in found)
                inside.update(tag for tag, in_article in found if in_article)
    yield pa.RecordBatch.from_arrays([pa.array(every, pa.string()), pa.array([inside[t] for t in every], pa.int64()),
                                      pa.array(every.values(), pa.int64())], names=["tag", "inside", "n"])


KNOWN_TAGS = INLINE | VOID | ARTICLE | frozenset().union(*ENDED_BY.values()) | frozenset(
    "html body header figcaption caption tbody thead tfoot summary hgroup center".split())


def tag_costs(pages: DataFrame, html: str = "html") -> dict[str, float]:
    """Cost of each tag, learned from all pages that mark their article by an ``article`` or ``main`` element.

    Tags that no such page has cost as much as those that only stand outside of articles.
    """
    counted = pages.select(html).mapInArrow(_count_tags, "tag string, inside long, n long")
    totals = counted.groupBy("tag").agg(F.sum("inside").alias("inside"), F.sum("n").alias("n")).collect()
    return {row.tag: 1 + OUTSIDE_COST * (1 - row.inside / row.n) for row in totals}


def extracted(html: Column, costs: dict[str, float]) -> Column:
    """Column with the main text; empty for null and empty pages and pages without words."""
    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page, costs) for page in pages.to_pylist()], pa.string())

    return extract(html)
