"""Extracts the main text of web pages.

A page is read as blocks of text, each with the elements it stands in.  Pages of one
host are aligned into a wrapper: a sequence of places where text stands, some of them
optional, some holding several blocks.  Text that is the same at one place of the
wrapper on all pages belongs to the site, not to the article.  Of the rest, the elements around
a block, and the words in their classes, ids and roles, tell the article's text from
menus, notices and the like.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import reduce
from html import unescape
from itertools import groupby

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.llm.tables import written

# A comment, an element whose content isn't text, any other tag, or text.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:svg|iframe)(?![\w-])[^>]*/>"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|title)(?![\w-])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|([^<]+|<)",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

# Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("hr br img input meta link wbr area base col embed source track".split())

# A start tag of the first kind also closes an open one of the kinds listed.
CLOSES = {"li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}

# Elements, and words in a class, id or role, that mark what isn't the article.
ASIDE = frozenset("nav header footer aside form menu dialog button".split())
NOTICE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|popup|modal|newsletter|subscribe|signup"
    r"|comments?|replies|disqus|sidebar|side|menu|nav\w*|breadcrumbs?|footer|related|recommended|share|social|widget"
    r"|pagination|pager|search|login|complementary|contentinfo)(?:$|[\s_-])",
    re.I,
)

HEADER = re.compile(r"(?:^|[\s_-])(?:header|masthead)(?:$|[\s_-])", re.I)

# Their classes describe the whole page.
WHOLE = frozenset(("html", "body"))

# Their ids are anchors named after the text, such as "related-work".
ANCHORED = frozenset("h1 h2 h3 h4 h5 h6 p".split())

FORM = re.compile(r"(?:(?<=/)|^)form(?:\.[^/]*)?(?=/|$)")
DIGITS = re.compile(r"\d+")

# Pages on which a text has to stand at one place to count as the site's.
LEAST_PAGES = 5

# Wrappers that one task aligns.  A host with more places than the second number has its wrapper
# aligned in sections, and its pages get only the constant text that they hold.
ALIGNED = 32
MOST_PLACES = 1000

Slot = tuple[str, str]  # the open elements, joined, and the block's text


def read_slots(html: str) -> list[Slot]:
    """The text blocks of a page, in order, each with the elements it stands in."""
    open_tags: list[tuple[str, str]] = []
    slots: list[Slot] = []
    text: list[str] = []

    def end_block() -> None:
        block = " ".join(unescape("".join(text)).split())
        if block:
            slots.append(("/".join(label for _, label in open_tags), block))
        text.clear()

    for found in TOKEN.finditer(html):
        _, closing, name, attributes, plain = found.groups()
        if plain is not None:
            text.append(plain)
        if not name:
            continue
        name = name.lower()
        if name == "br":
            text.append(" ")
        if name not in BLOCKS and name != "button":
            continue
        end_block()
        if closing:
            at = max((i for i, (tag, _) in enumerate(open_tags) if tag == name), default=len(open_tags))
            del open_tags[at:]
            continue
        closed = CLOSES.get(name, ("p",))
        while open_tags and open_tags[-1][0] in closed:
            open_tags.pop()
        if name not in VOID:
            marks = "" if name in WHOLE else " ".join(a or b or c for kind, a, b, c in ATTRIBUTE.findall(attributes) if kind.lower() != "id" or name not in ANCHORED)
            open_tags.append((name, f"{name}.{marks}".replace("/", " ") if marks else name))
    end_block()
    return slots


def main_text(slots: list[Slot], constant: frozenset[int] = frozenset()) -> str:
    """The blocks of a page that belong to the article, joined by an empty line.

    Those inside ``article`` or ``main`` if the page has text there, else all;
    never those in menus, headers, footers, notices, adverts, forms or comments.  What
    is ``constant`` in the host's wrapper goes too, unless it makes up half of the text or more: then
    it is the page that has copies.
    """
    fixed = {i for _, key, blocks in outline(slots) if key in constant for i in blocks} if constant else set()
    around = sum(len(block) for place, block in slots if FORM.search(place))
    if 2 * around > sum(len(block) for _, block in slots):  # a form around the page itself
        slots = [(FORM.sub("div", place), block) for place, block in slots]
    places = {place: _place(place) for place, _ in slots}
    framed = any(inside and not aside for inside, aside in places.values())
    wanted = {place for place, (inside, aside) in places.items() if not aside and (inside or not framed)}
    article = {i: block for i, (place, block) in enumerate(slots) if place in wanted}
    own = {i: block for i, block in article.items() if i not in fixed}
    copied = 2 * sum(map(len, own.values())) <= sum(map(len, article.values()))
    return "\n\n".join((article if copied else own).values())


def outline(slots: list[Slot]) -> list[tuple[str, int, range]]:
    """A page as places, with a key of the text there and the numbers of its blocks.

    Blocks in a row at one place are a repeated group.  Its first and last are places of
    their own, so a fixed line before or after an article's paragraphs is told from them.
    Numbers in a place differ from page to page and don't count.
    """
    found, at = [], 0
    for place, group in groupby(slots, lambda slot: DIGITS.sub("", slot[0])):
        texts = [block for _, block in group]
        end = at + len(texts)
        for mark, blocks in (("^", range(at, at + 1)), ("*", range(at + 1, end - 1)), ("$", range(max(at + 1, end - 1), end))):
            if blocks:
                text = "\n".join(texts[blocks.start - at : blocks.stop - at])
                found.append((place + mark, xxhash.xxh64_intdigest(f"{place}{mark}\n{text}") - (1 << 63), blocks))
        at = end
    return found


Wrapper = list[tuple[str, int, int, int]]  # place, least and largest key there, and pages that have it


def align(one: Wrapper, other: Wrapper) -> Wrapper:
    """A wrapper that fits the pages of both; places that only one side has become optional."""
    merged: Wrapper = []
    for kind, a, b, c, d in SequenceMatcher(None, [w[0] for w in one], [w[0] for w in other], autojunk=False).get_opcodes():
        if kind == "equal":
            merged += [(x[0], min(x[1], y[1]), max(x[2], y[2]), x[3] + y[3]) for x, y in zip(one[a:b], other[c:d], strict=True)]
        else:
            merged += one[a:b] + other[c:d]
    return merged


def _place(place: str) -> tuple[bool, bool]:
    """Whether a block stands inside the article element, and whether in something else than the article's text."""
    tags = [label.partition(".") for label in place.split("/")]
    inside = [i for i, (tag, _, _) in enumerate(tags) if tag in ("article", "main")]
    if not inside:
        return False, any(tag in ASIDE or NOTICE.search(marks) or HEADER.search(marks) for tag, _, marks in tags)
    # A header inside the article holds its headline.
    aside = any(tag in ASIDE and tag != "header" or NOTICE.search(marks) for tag, _, marks in tags[inside[0] + 1 :])
    nested = sum(tags[i][0] == "article" for i in inside) > 1
    comments = any(NOTICE.search(marks) and "comment" in marks.lower() for _, _, marks in tags[: inside[0]])
    return True, aside or nested or comments


WRAPPER = "host string, section long, places array<string>, low array<long>, high array<long>, pages array<long>"
COLUMNS = ["places", "low", "high", "pages"]


def _rows(wrappers: list[tuple[str, int, Wrapper]]) -> pd.DataFrame:
    return pd.DataFrame([(host, section, *([w[i] for w in wrapper] for i in range(4))) for host, section, wrapper in wrappers], columns=["host", "section", *COLUMNS])


def _wrappers(frame: pd.DataFrame) -> Iterator[Wrapper]:
    return (list(zip(*row, strict=True)) for row in frame[COLUMNS].itertuples(index=False))


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """The wrapper of each ``host`` of ``pages`` (``host``, ``html``), in one or more sections.

    Each task aligns its own pages; then a few wrappers at a time are aligned, in rounds,
    until every host has one.  So no task holds a whole host.  Only equal places are ever
    aligned, so a wrapper of very many is dealt into sections by place, and none is left out.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found: dict[str, Wrapper] = {}
            full = []
            for host, html in zip(frame["host"], frame["html"], strict=True):
                page = [(place, key, key, 1) for place, key, _ in outline(read_slots(html))]
                found[host] = align(found[host], page) if host in found else page
                if len(found[host]) > MOST_PLACES:
                    full.append((host, 0, found.pop(host)))
            yield _rows([*((host, 0, wrapper) for host, wrapper in found.items()), *full])

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            dealt: list[tuple[str, int, Wrapper]] = []
            for host, sections, wrapper in zip(frame["host"], frame["sections"], _wrappers(frame), strict=True):
                parts: dict[int, Wrapper] = {}
                for place in wrapper:
                    parts.setdefault(xxhash.xxh64_intdigest(place[0]) % sections, []).append(place)
                dealt += [(host, section, part) for section, part in parts.items()]
            yield _rows(dealt)

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        return _rows([(frame["host"].iloc[0], frame["section"].iloc[0], reduce(align, _wrappers(frame)))])

    wrappers = written(pages.mapInPandas(read, WRAPPER), "wrappers")
    places = wrappers.select("host", F.explode("places").alias("place")).distinct().groupBy("host").count()
    wide = written(places.where(F.col("count") > MOST_PLACES).select("host", F.ceil(F.col("count") / MOST_PLACES).alias("sections")), "wide-hosts")
    if not wide.isEmpty():
        narrow = wrappers.join(wide, "host", "left_anti")
        wrappers = written(narrow.unionByName(wrappers.join(wide, "host").mapInPandas(split, WRAPPER)), "wrappers")
    turn = 0
    while wrappers.groupBy("host", "section").count().where("count > 1").limit(1).count():
        turn += 1
        parts = F.ceil(F.count("*").over(Window.partitionBy("host", "section")) / ALIGNED)
        dealt = wrappers.withColumn("part", F.pmod(F.xxhash64("low", "high", "pages", F.lit(turn)), parts))
        wrappers = written(dealt.groupBy("host", "section", "part").applyInPandas(merge, WRAPPER), "wrappers")
    return wrappers


def constant_text(rows: DataFrame) -> DataFrame:
    """Keys of the text that belongs to the site, for the pages of each ``known_host``.

    A host with very many has a row for each text of a page instead, with the page's hash and
    the keys found there; ``page`` is null for the others.
    """
    wrappers = learn_wrappers(rows.select("host", "html"))
    same = F.filter(F.arrays_zip("low", "high", "pages"), lambda w: (w["low"] == w["high"]) & (w["pages"] >= LEAST_PAGES))
    keys = written(wrappers.select(F.col("host").alias("known_host"), F.explode(F.transform(same, lambda w: w["low"])).alias("key")), "constant-keys")
    sizes = keys.groupBy("known_host").count()
    crowded = written(sizes.where(F.col("count") > MOST_PLACES).select("known_host"), "crowded-hosts")
    whole = keys.join(crowded, "known_host", "left_anti").groupBy("known_host").agg(F.collect_list("key").alias("constant"))
    whole = whole.select("known_host", F.lit(None).cast("long").alias("page"), "constant")
    if crowded.isEmpty():
        return written(whole, "constant-text")

    def held(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = frame[["known_host", "page"]].assign(key=[list({key for _, key, _ in outline(read_slots(html))}) for html in frame["html"]])
            yield found.explode("key").dropna(subset=["key"]).astype({"key": "int64"})

    asking = rows.join(crowded, rows["host"] == crowded["known_host"]).select("known_host", F.xxhash64("html").alias("page"), "html")
    asked = asking.mapInPandas(held, "known_host string, page long, key long")
    own = asked.join(keys, ["known_host", "key"]).groupBy("known_host", "page").agg(F.collect_set("key").alias("constant"))
    return written(whole.unionByName(own), "constant-text")


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``.  Returns for every row
    ``page_id``, ``url`` and ``text``: the article's blocks in page order, joined
    by an empty line, with character references decoded and white space inside a
    block turned into single spaces.  A null or empty page has an empty text, as
    has one without any article text.  Pages without a host share a wrapper.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[^:/?#]*://([^/?#]*)", 1), F.lit("")))
    # pandas rounds large numbers beside a null.
    rows = pages.select(F.col("page_id").cast("string").alias("page_id"), "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    constant = constant_text(rows)

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            known = [frozenset(c) if c is not None else frozenset() for c in frame["constant"]]
            yield frame[["page_id", "url"]].assign(text=[main_text(read_slots(html), c) for html, c in zip(frame["html"], known, strict=True)])

    whole = constant.where("page IS NULL").drop("page")
    joined = rows.join(whole, rows["host"] == whole["known_host"], "left").drop("known_host")
    own = constant.where("page IS NOT NULL").select(F.col("known_host").alias("own_host"), F.col("page").alias("own_page"), F.col("constant").alias("own"))
    if not own.isEmpty():
        joined = joined.join(own, (F.col("host") == F.col("own_host")) & (F.xxhash64("html") == F.col("own_page")), "left")
        joined = joined.withColumn("constant", F.coalesce("constant", "own"))
    joined = joined.select("page_id", "url", "html", "constant")
    found = joined.mapInPandas(read, "page_id string, url string, text string")
    return found.withColumn("page_id", found["page_id"].cast(pages.schema["page_id"].dataType))
