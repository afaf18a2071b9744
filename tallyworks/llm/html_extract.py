"""Main text of web pages by deduction of each site's template.

Pages of one host come from few templates.  The structural elements of a template
(its containers, named by their path of tags, classes and ids) occur together: on
the same pages, equally often.  So every container of a host gets an occurrence
vector over the host's pages, containers with equal vectors form an equivalence
class, and classes found on enough pages are valid frames.  Containers nest by
their paths; what lies between them is a slot.  Each frame's main slot is the
innermost container that holds most of its text once menus, notices and other
furniture are set aside, or the one the site marks as its article.

The vectors are order-free hashes summed up by Spark, so no task sees all pages of
a host.  Text inside the main slot stays, even if every page repeats it.  Text
around a deduced slot goes only where the site's pages repeat what stands there.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Container, Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tallyworks.plans.workspace import cut_lineage

_RAW = "script|style|noscript|template|svg|iframe|object|canvas|select|textarea|button|title"
#: What follows an element's name in its tag.  A quote opens a value only after ``=``; elsewhere it is a slip of the author's.
_INSIDE = r"""(?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+"""
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/]){_INSIDE}(?<=/)>|<({_RAW})(?=[\s/>]){_INSIDE}>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)({_INSIDE})(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMED = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+|[A-Z][a-z]*")

#: Elements that make up a page's structure; other block elements only end a block of text.
CONTAINERS = frozenset("html body main article section div nav header footer aside form ul ol dl table figure dialog menu".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption blockquote pre hr address figcaption details summary fieldset".split())
#: Tags, and words in classes, ids and roles, of everything that is not the article.
FURNITURE_TAGS = frozenset("nav header footer aside dialog menu head".split())
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navigation navbar menu breadcrumb breadcrumbs sidebar aside footer header "
    "masthead cookie cookies consent notice notices alert popup modal newsletter subscribe signup login search share sharing social related "
    "recommended comment comments reply replies disqus widget pagination pager toolbar contentinfo complementary".split()
)
_ARTICLE_WORDS = frozenset({"main", "articlebody"})
#: Whole names of readers' comments, which can be longer than the article.
_TALK = re.compile(r"(?:comments?|repl(?:y|ies)|disqus)(?:[-_]?(?:area|body|list|section|thread|wrapper))?", re.I)


class _Token(NamedTuple):
    """What a container's tag says about it."""

    tag: str
    names: tuple[str, ...]
    furniture: bool  # by its tag
    worded: bool  # furniture by its words, or a form: unless it turns out to wrap the article
    heading: bool  # a header, which holds the title when it is inside the article
    talk: bool
    article: bool
    marked: bool  # an article beyond doubt


@lru_cache(maxsize=4096)
def _token(tag: str, attributes: str) -> _Token:
    names, words = [], set()
    for key, *values in _NAMED.findall(attributes) if attributes.strip() else ():
        value = "".join(values)
        words.update(word.lower() for word in _WORDS.findall(value))
        words.add(value.lower())
        if key.lower() in ("class", "id"):
            names += value.split()
    hits = words & FURNITURE_WORDS
    marked = tag in ("article", "main") or "articlebody" in words
    return _Token(
        tag, tuple(sorted(names)), tag in FURNITURE_TAGS, bool(hits) or tag == "form", tag == "header" or hits == {"header"},
        any(map(_TALK.fullmatch, names)), marked or bool(words & _ARTICLE_WORDS), marked,
    )


class Place(NamedTuple):
    """Where a container stands.  Containers are told apart by a hash of their tags and names from the page down, so a deep page costs no more than its tags."""

    key: int
    depth: int
    furniture: bool
    article: int  # 2 in an article or main element, 1 in what names mark as its body
    side: int  # key of the innermost container that only its share of text keeps from being furniture, or 0


class Block(NamedTuple):
    """A text block of a page, or without text the place where a container opens."""

    node: int  # the container's number, -1 for the page
    spot: int  # the container's key together with the block's own tag
    text: str


class Page(NamedTuple):
    """What a page holds outside furniture."""

    parents: list[int]
    places: list[Place]  # the last is the page as a whole
    blocks: list[Block]


def _read(page: str) -> tuple[list[tuple[int, _Token]], list[tuple[int, str, str]], set[int]]:
    """Containers in order, each with its parent's number; text blocks and openings with their container's number and own tag; containers with a top heading."""
    nodes: list[tuple[int, _Token]] = []
    found: list[tuple[int, str, str]] = []
    titled: set[int] = set()
    stack = [-1]
    held: list[str] = []
    open_tags: Counter[str] = Counter()
    at = 0
    leaf = ""

    def flush() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            found.append((stack[-1], leaf, text))

    for match in _TOKEN.finditer(page):
        held.append(page[at : match.start()])
        at = match.end()
        tag = (match[3] or "").lower()
        if tag == "br":
            held.append(" ")
        elif tag in BLOCKS:
            flush()
            if tag == "h1":
                titled.add(stack[-1])
            leaf = "" if match[2] or tag in CONTAINERS else tag
            if tag not in CONTAINERS:
                continue
            if not match[2]:
                nodes.append((stack[-1], _token(tag, match[4])))
                stack.append(len(nodes) - 1)
                open_tags[tag] += 1
                found.append((stack[-1], "", ""))
            elif open_tags[tag]:
                closed = ""
                while closed != tag:
                    closed = nodes[stack.pop()][1].tag
                    open_tags[closed] -= 1
    held.append(page[at:])
    flush()
    return nodes, found, titled


def read_page(page: str, names: Container[str]) -> Page:
    """The text blocks of a page in order; every container also gives one block without text where it opens.

    Containers are named by the classes and ids that are in ``names``, and none of the page as a whole.

    Tags like ``nav`` mark furniture.  Words in names do so only where they cannot mean a wrapper
    (``<div class="with-sidebar">``): not on the page itself, the outermost marked article
    or a container with half of the page's text.
    """
    nodes, found, titled = _read(page)
    chars = [0] * (len(nodes) + 1)  # the last is the page
    for i, _, text in found:
        chars[i] += len(text)
    for i in range(len(nodes) - 1, -1, -1):
        chars[nodes[i][0]] += chars[i]
        if i in titled:
            titled.add(nodes[i][0])
    top = Place(0, 0, False, 0, 0)
    places: list[Place] = []
    for i, (parent, token) in enumerate(nodes):
        above = places[parent] if parent >= 0 else top
        named = () if token.tag in ("html", "body") else filter(names.__contains__, token.names)
        key = _hash(f"{above.key}/{'.'.join([token.tag, *named])}")
        furniture, side = above.furniture, above.side
        if not furniture and not (above.article and token.heading):
            known = token.tag in ("html", "body") or (token.marked and not above.article and (not token.talk or i in titled))
            wraps = known or (2 * chars[i] >= chars[-1] and (not token.talk or i in titled))
            furniture = token.furniture or (token.worded and not wraps)
            if token.worded and not known:
                side = key
        level = 0 if furniture else max(above.article, 2 if token.tag in ("article", "main") else int(token.article))
        places.append(Place(key, above.depth + 1, furniture, level, side))
    places.append(top)
    kept = [Block(i, _hash(f"{places[i].key}>{leaf}") if text else places[i].key, text) for i, leaf, text in found if not places[i].furniture]
    return Page([parent for parent, _ in nodes], places, kept)


def layout_names(pages: DataFrame, least_share: float = 0.05) -> DataFrame:
    """``host, names``: the classes and ids of each host that belong to its layout.

    Left out are names on under ``least_share`` of the host's pages, numbered names on a single page of several,
    and all names that differ only in their numbers when most of them are left out for that: those number
    pages (``post-123``), not columns of a grid.
    """
    values = F.regexp_extract_all("html", F.lit(r"""(?i)\b(?:class|id)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)"""), F.lit(1))
    names = F.flatten(F.transform(values, lambda value: F.split(F.regexp_replace(value, r"""^["']|["']$""", ""), r"\s+")))
    # The empty name stands for the page itself.
    on_page = F.array_distinct(F.concat(F.array(F.lit("")), F.coalesce(names, F.array().cast("array<string>"))))
    counts = cut_lineage(
        pages.select("host", F.explode(on_page).alias("name")).groupBy("host", "name").agg(F.count(F.lit(1)).alias("_pages"))
        .withColumn("_family", F.regexp_replace("name", r"\d+", "0"))
    )
    totals = counts.where("name = ''").select("host", F.col("_pages").alias("_all"))
    least = F.when(F.col("name").rlike(r"\d"), F.least("_all", F.greatest(F.lit(2), least_share * F.col("_all")))).otherwise(least_share * F.col("_all"))
    judged = counts.join(totals, "host").withColumn("_recurs", F.col("_pages") >= least)
    numbers = judged.where("name rlike '[0-9]'").groupBy("host", "_family").agg(F.avg(F.col("_recurs").cast("int")).alias("_share")).where("_share < 0.5")
    return judged.where("_recurs").join(numbers, ["host", "_family"], "left_anti").groupBy("host").agg(F.collect_list("name").alias("names"))


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def _parts(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Per page, each container outside furniture with the text below it, and the text blocks where no element is the article."""
    for pages, layouts in batches:
        rows = []
        for html_text, names in zip(pages, layouts, strict=True):
            page = read_page(html_text or "", frozenset(names))
            below = [0] * len(page.places)  # the last is the page
            for block in page.blocks:
                below[block.node] += len(block.text)
            for i in range(len(page.parents) - 1, -1, -1):
                below[page.parents[i]] += below[i]
            times: dict[int, int] = defaultdict(int)
            chars: dict[int, int] = defaultdict(int)
            seen: dict[int, Place] = {}
            for place, size in zip(page.places[:-1], below, strict=False):
                if not place.furniture:
                    times[place.key] += 1
                    chars[place.key] += size
                    seen[place.key] = place
            parts = [
                {"path": key, "depth": seen[key].depth, "times": n, "chars": chars[key], "page_chars": below[-1], "article": seen[key].article}
                for key, n in times.items()
            ]
            if all(place.article < 2 for place in seen.values()):
                longest = _hash(max((block.text for block in page.blocks), key=len, default=""))
                texts = {(block.spot, block.text) for block in page.blocks if block.text}
                parts += [{"path": spot, "text": _hash(text), "chars": len(text), "beside": longest} for spot, text in texts]
            rows.append(parts)
        yield pd.Series(rows, dtype=object)


def site_templates(pages: DataFrame, least_share: float = 0.05, most_text: float = 0.7) -> DataFrame:
    """``host, slots, repeated``; ``pages`` has host, url, html and the host's layout names.

    ``slots`` are the main slots of each host's frames, marked articles first, then the innermost.
    A class of containers is valid on at least ``least_share`` of the host's pages,
    and a container can be a main slot if it is marked as the article or holds ``most_text`` of the text outside furniture.

    ``repeated`` are the places of template text: most of what stands there also stands beside another page's longest block.
    """
    parts = pandas_udf(_parts, "array<struct<path:long,depth:int,text:long,times:int,chars:long,page_chars:long,article:int,beside:long>>")
    seen = pages.select("host", F.xxhash64("url", "html").alias("_page"), F.explode_outer(parts("html", "names")).alias("_c")).select("host", "_page", "_c.*")
    grouped = cut_lineage(
        seen.where(F.col("path").isNotNull())
        .groupBy("host", "path", "text")
        .agg(
            F.bit_xor(F.xxhash64("_page", "times")).alias("_vector"),
            F.count(F.lit(1)).alias("_pages"),
            F.sum("chars").alias("_chars"),
            F.sum("page_chars").alias("_of"),
            F.max("article").alias("_article"),
            F.max("depth").alias("_depth"),
            (F.min("beside") < F.max("beside")).alias("_repeats"),
        )
    )
    vectors = grouped.where(F.col("text").isNull())
    depth = F.col("_depth")
    # The outermost marked article, or else the innermost container with most of the text.
    rank = F.struct(F.col("_article").alias("a"), F.when(F.col("_article") > 0, -depth).otherwise(depth).alias("b"), "_chars", "path")
    slots = (
        vectors.where((F.col("_article") > 0) | (F.col("_chars") >= most_text * F.col("_of")))
        .groupBy("host", "_vector", "_pages")
        .agg(F.max(rank).alias("_best"))
    )
    support = vectors.groupBy("host").agg(F.max("_pages").alias("_all"))
    frames = (
        slots.join(support, "host").where(F.col("_pages") >= least_share * F.col("_all")).groupBy("host")
        .agg(F.sort_array(F.collect_list(F.struct("_best.a", "_best.b", "_pages", "_best.path")), asc=False).alias("_slots"))
        .select("host", F.col("_slots.path").alias("slots"))
    )
    places = (
        grouped.where(F.col("text").isNotNull())
        .groupBy("host", "path")
        .agg(F.sum("_pages").alias("_pages"), F.sum("_chars").alias("_chars"), F.sum(F.when(F.col("_repeats"), F.col("_chars"))).alias("_again"))
        .where(2 * F.col("_again") > F.col("_chars"))
    )
    repeated = places.join(support, "host").where(F.col("_pages") >= least_share * F.col("_all")).groupBy("host").agg(F.collect_list("path").alias("repeated"))
    return frames.join(repeated, "host", "left")


def _main_text(page: Page, slots: list[int], repeated: Container[int]) -> Iterator[str]:
    """The text of the main slot and, unless that is an article element, the page's own text around it."""
    opened = {block.spot: block.node for block in page.blocks if not block.text}
    main = next((opened[slot] for slot in slots if slot in opened), -1)
    target, around = page.places[main], {0}
    while main >= 0:
        around.add(page.places[main].key)
        main = page.parents[main]
    inside = [False] * len(page.places)
    for i, parent in enumerate(page.parents):
        inside[i] = page.places[i].key == target.key or inside[parent]
    for block in page.blocks:
        if not target.depth or inside[block.node] or (target.article < 2 and block.spot not in repeated and page.places[block.node].side in around):
            yield block.text


def _slot_text(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
    for batch in batches:
        texts = []
        for html_text, names, slots, repeated in zip(*batch, strict=True):
            page = read_page(html_text or "", frozenset(names))
            texts.append("\n\n".join(filter(None, _main_text(page, [] if slots is None else slots, frozenset(() if repeated is None else repeated)))))
        yield pd.Series(texts, dtype=object)


def extract_main_text(pages: DataFrame, broadcast_hosts: int = 100_000) -> DataFrame:
    """``page_id, url, text`` of every row of ``pages`` (page_id, url, html).

    ``text`` is the blocks of the main slot in page order, with the page's own text around
    it (a headline above the body) unless the slot is an article element, joined by an empty line: character references decoded, markup dropped, white space inside a block turned to single
    spaces.  A page that has none of its host's main slots keeps all text outside furniture.

    A null or empty page gives an empty text; pages with a null url count as one host.
    Templates are broadcast up to ``broadcast_hosts`` hosts and joined by a shuffle beyond.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    placed = pages.select("page_id", "url", "html", host.alias("host"))

    def with_sites(rows: DataFrame, sites: DataFrame) -> DataFrame:
        sites = cut_lineage(sites)
        return rows.join(F.broadcast(sites) if sites.count() <= broadcast_hosts else sites, "host", "left")

    placed = with_sites(placed, layout_names(placed))
    return with_sites(placed, site_templates(placed)).select("page_id", "url", pandas_udf(_slot_text, "string")("html", "names", "slots", "repeated").alias("text"))
