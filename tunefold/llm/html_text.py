"""Main text of web pages by template deduction.

Pages of one host come from a template. Tokens (elements in their place, and texts in theirs) that
occur equally often on every page share an occurrence vector and form an equivalence class. Classes
found on nearly all pages, in the same order, nest into the host's template; what lies between is
a slot. The slots of the article are the main text.
"""

from __future__ import annotations

import html as entities
import re
from bisect import bisect_left
from collections import Counter
from functools import lru_cache

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunefold.llm.storage import saved

#: Share of a host's pages that a template class must stand on, its tokens at least, and the
#: distinct pages that a host needs before a template is deduced.
SUPPORT, CLASS_TOKENS, MIN_PAGES = 0.8, 3, 5

#: What follows a tag's name: quotes count after an equals sign only, so a stray one does no harm.
ATTRIBUTES = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|noscript|template|textarea|svg|iframe|head)\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<!(?:[^>]*)>|<(/?)([a-z][^\s/>]*)({ATTRIBUTES})>",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements inside a line of text, elements without content, and elements that hold no article text.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr br img".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
ASIDE = set("nav footer aside form button select menu dialog label".split())
#: Words in class, id or role that mark such parts.
ASIDE_WORD = re.compile(
    r"ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notices?|popup|modal|overlay"
    r"|sidebar|side|menu|nav\w*|breadcrumbs?|header|masthead|footer|comments?|disqus|replies|respond|share|sharing|social"
    r"|related|recommended|newsletter|subscribe|signup|login|search|widget"
)
#: Of these, words that name parts of an article too, and words that say nothing about a part's content.
ARTICLE_WORDS = {"header", "masthead", "side"}
LAYOUT_WORDS = set(
    "area article articles bar blog block bottom box button buttons container content entry form group icons inline inner"
    " item items left link links list main page post posts primary right secondary section site slot top unit wrap wrapper".split()
)


@lru_cache(maxsize=4096)
def names_side_part(names: str, inside: bool) -> bool:
    """Whether an element's names mark a side part.

    Around the article one telling word is enough. Inside it the whole name must speak of a side part:
    ``related-posts`` does, but ``related-work`` may head a section, and ``entry-header`` holds the headline.
    """
    for name in names.lower().split():
        words = [w for w in re.split(r"[_-]+", name) if w]
        telling = [w for w in words if ASIDE_WORD.fullmatch(w)]
        if not inside and telling:
            return True
        if set(telling) - ARTICLE_WORDS and all(w in telling or w in LAYOUT_WORDS or w.isdigit() for w in words):
            return True
    return False


def page_blocks(page: str) -> list[tuple[str, str, bool, bool]]:
    """Blocks of text in page order: (place, text, aside, in an article).

    ``place`` names the open elements around the block. Unclosed and stray tags are tolerated:
    an end tag closes up to its nearest open element, and one without an element is ignored.
    An element around the page's main article is no side part, whatever its name says. That
    article is the one with the most text outside its own side parts; articles that are named
    like a side part, such as single comments, come last. One inside a side part, with less text than
    the page has outside all of them, is a teaser and changes nothing.
    """
    # Open elements: tag, name, number of the side part or 0, number of the article or 0.
    stack: list[tuple[str, str, int, int]] = []
    found, parts, at, opened = [], [], 0, 0
    articles: dict[int, tuple[bool, set[int]]] = {}  # not named as a side part, side parts around it
    sizes: Counter[int] = Counter()

    def flush() -> None:
        text = " ".join(entities.unescape("".join(parts)).split())
        parts.clear()
        if text:
            sides = {x[2] for x in stack if x[2]}
            found.append(("/".join(x[1] for x in stack), text, sides, any(x[3] for x in stack)))
            for _, _, side, article in reversed(stack):
                if side:
                    break
                if article:
                    sizes[article] += len(text)

    for match in MARKUP.finditer(page):
        parts.append(page[at : match.start()])
        at = match.end()
        tag = (match[3] or "").lower()
        if tag in INLINE:
            parts.append(" " * (tag in ("br", "img")))
            continue
        if not tag:
            continue
        flush()
        if match[2]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
        elif tag not in VOID:
            if stack and stack[-1][0] == "p":  # a block ends an open paragraph
                stack.pop()
            names = " ".join(a or b or c for a, b, c in NAMES.findall(match[4])) if match[4] else ""
            article = tag in ("article", "main")
            inside = article or any(x[3] for x in stack)
            named = names_side_part(names, inside and not article)
            aside = tag in ASIDE or (tag == "header" and not inside) or (named and not article and tag not in ("html", "body"))
            opened += 1
            if article:
                articles[opened] = (not named, {x[2] for x in stack if x[2]})
            stack.append((tag, f"{tag}.{names}" if names else tag, opened * aside, opened * article))
    parts.append(page[at:])
    flush()
    main = max(sizes, key=lambda a: (articles[a][0], sizes[a]), default=0)
    plain = sum(len(text) for _, text, sides, article in found if not sides and not article)
    around = articles[main][1] if main and sizes[main] > plain else set()
    return [(place, text, not sides <= around, article) for place, text, sides, article in found]


def _in_article(blocks: list[tuple[str, str, bool, bool]]) -> list[bool]:
    """Whether each block may be main text: no side part and, where the page marks an article, in it."""
    marked = any(article and not aside for _, _, aside, article in blocks)
    return [not aside and (article or not marked) for _, _, aside, article in blocks]


def _tokens(blocks: list[tuple[str, str, bool, bool]]) -> list[tuple[int, int]]:
    """For each block the tokens of its place and of its text there."""

    def token(x: str) -> int:
        return xxhash.xxh64_intdigest(x) - 2**63

    return [(token(place), token(f"{place}\n{text}")) for place, text, _, _ in blocks]


def _host(url: str) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^/]*//([^/?#]*)", 1))


def page_tokens(pages: DataFrame) -> DataFrame:
    """``host, page, token, n, position``: how often, and where first, a page holds each token.

    ``page`` hashes the text of the article, so pages that show one article in other surroundings share it.
    """

    def count(batches):
        for batch in batches:
            rows = []
            for host, page in zip(batch["host"], batch["html"]):
                blocks = page_blocks(page)
                own = [t for pair in _tokens(blocks) for t in pair]
                text = "\n".join(b[1] for b, inside in zip(blocks, _in_article(blocks)) if inside)
                key, first = xxhash.xxh64_intdigest(text) - 2**63, {t: i for i, t in reversed(list(enumerate(own)))}
                rows += [(host, key, t, n, first[t]) for t, n in Counter(own).items()]
            yield pd.DataFrame(rows, columns=["host", "page", "token", "n", "position"])

    rows = pages.where("html is not null").select(_host("url").alias("host"), "html")
    return rows.mapInPandas(count, "host string, page bigint, token bigint, n int, position int")


def deduce_templates(pages: DataFrame) -> DataFrame:
    """``host, template``: for each host the tokens of its valid classes, with class and place.

    An occurrence vector is told by a combined hash of page and count, so that the pages of one
    host never have to meet in one task. Pages with the same article count once.
    """
    tokens = saved(page_tokens(pages), "page-tokens")
    once = tokens.groupBy("host", "token", "page").agg(F.max("n").alias("n"), F.min("position").alias("position"))
    sizes = tokens.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    vectors = once.groupBy("host", "token").agg(
        F.count("*").alias("support"),
        F.bit_xor(F.xxhash64("page", "n")).alias("class"),
        F.avg("position").alias("position"),
    )
    frequent = vectors.join(sizes.where(F.col("pages") >= MIN_PAGES), "host").where(
        F.col("support") >= SUPPORT * F.col("pages")
    )
    valid = frequent.groupBy("host", "class").agg(F.collect_list(F.struct("position", "token")).alias("tokens"))
    valid = valid.where(F.size("tokens") >= CLASS_TOKENS)
    # A class holds at most the tokens of a page, and a host at most 1 / SUPPORT as many.
    return valid.groupBy("host").agg(F.collect_list(F.sort_array("tokens")).alias("template"))


def nested_classes(classes: list[list[int]]) -> list[list[int]]:
    """The classes, each given by its places on a page, that nest into one template.

    Two classes nest if one lies between two neighbouring tokens of the other, or beside it. Larger
    classes come first; one that is out of order, or interleaves with a class before it, is left out.
    """

    def in_one_gap(inner: list[int], outer: list[int]) -> bool:
        return bisect_left(outer, inner[0]) == bisect_left(outer, inner[-1])

    kept: list[list[int]] = []
    for places in sorted(classes, key=len, reverse=True):
        if places and places == sorted(places) and all(in_one_gap(places, k) or in_one_gap(k, places) for k in kept):
            kept.append(places)
    return kept


def article_text(page: str, template: list[list[tuple[float, int]]]) -> str:
    """Text in the article's slots, one line for each block.

    Classes that do not nest on this page are not part of its template. Text
    tokens of the other classes are fixed text. What is left are slots; those inside menus,
    notices and the like are passed over, and where the page marks an article, so is the rest.
    If fixed text makes up most of a marked article, the article itself recurs, with another date
    or advert in it, and stays whole.
    """
    blocks = page_blocks(page)
    tokens = _tokens(blocks) if template else [(0, 0)] * len(blocks)
    first = {t: i for i, t in reversed(list(enumerate(t for pair in tokens for t in pair)))}
    order = {i: t for t, i in first.items()}
    nested = nested_classes([[first[t] for _, t in group if t in first] for group in template])
    fixed = {order[i] for places in nested for i in places}
    slots = [(b, token) for b, (_, token), inside in zip(blocks, tokens, _in_article(blocks)) if inside]
    known = sum(len(b[1]) for b, token in slots if token in fixed)
    if slots and slots[0][0][3] and 2 * known > sum(len(b[1]) for b, _ in slots):
        fixed = set()
    return "\n".join(b[1] for b, token in slots if token not in fixed)


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page; ``pages`` has page_id, url and html.

    Null and empty pages, and pages without an article, have the text ``''``. Pages without a
    host share the host ``''``. Repeated rows stay repeated; other columns are ignored.
    """
    templates = saved(deduce_templates(pages), "templates")

    def extract(batches):
        for batch in batches:
            found = []
            for page, template in zip(batch["html"], batch["template"]):
                groups = [[(x["position"], x["token"]) for x in group] for group in template] if template is not None else []
                found.append(article_text(page or "", groups))
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": found})

    # Templates are few and short beside the pages; Spark broadcasts them if they are small enough.
    joined = pages.select("page_id", "url", "html", _host("url").alias("host")).join(templates, "host", "left")
    return joined.select("page_id", "url", "html", "template").mapInPandas(
        extract, "page_id bigint, url string, text string"
    )
