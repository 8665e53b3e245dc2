"""Finds licence notices and texts by the Dice coefficient of word bigrams.

Every template is compared with stretches of its own length, wherever they stand in a
text.  A stretch alike enough must hold one of the template's rarer bigrams, so only
stretches around those are compared, and none whose size alone rules it out.  All of it
is DataFrame functions on one row at a time, without a shuffle.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOUND = "struct<names: array<string>, last: struct<start: int, rank: struct<unlike: double, shortness: int, license: string>, stop: int>>"


def normal_words(text: Column) -> Column:
    """Words of letters and digits in lower case, without punctuation."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def bigrams(words: Column) -> Column:
    """The pairs of neighbouring words in order."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n), lambda a, b: F.concat_ws(" ", a, b))


def rare_bigrams(pairs: list[str], similarity: float) -> list[str]:
    """Bigrams of a template of which every stretch alike enough holds one.

    Two sets of this Dice coefficient share a fixed part of either, so one that lacks all
    of these can't reach it.  Long bigrams are taken, as they are rare in other texts.
    """
    distinct = sorted(set(pairs), key=lambda pair: (-len(pair), pair))
    shared = ceil(len(distinct) * similarity / (2 - similarity) - 1e-9)
    return distinct[: len(distinct) - shared + 1]


def named(found: Column) -> Column:
    """The names so far with that of the last match, if there is one."""
    name = found["last"]["rank"]["license"]
    return F.when(name.isNull(), found["names"]).otherwise(F.array_union(found["names"], F.array(name)))


def choose(found: Column, match: Column) -> Column:
    """Keeps the more alike of two matches that overlap, and both of two that don't."""
    last = found["last"]
    apart = last.isNull() | (match["start"] >= last["stop"])
    better = F.when(match["rank"] < last["rank"], match).otherwise(last)
    return F.struct(
        F.when(apart, named(found)).otherwise(found["names"]).alias("names"), F.when(apart, match).otherwise(better).alias("last")
    ).cast(FOUND)


def scan_licenses(documents: DataFrame, templates: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The licence texts and notices in every document.

    ``documents`` has ``doc_id`` and ``text``; ``templates`` has ``license`` and ``text``
    and becomes part of the plan, so it should hold some hundreds of texts of a page or
    less.  A template is found where a stretch of as many bigrams, lined up by a
    rare one, has a Dice coefficient of ``similarity`` or more (above 0).  Read from the
    start, the more alike of two overlapping finds stays, then the longer one, then
    the first name: a notice of the LGPL isn't one of the GPL too.

    Returns one row for every row of ``documents``: ``doc_id``, ``licenses`` (the
    sorted names found, empty if none) and ``similarity`` (the highest, else null).
    Missing and empty texts have none, and templates of less than two words are never found.
    """
    words = normal_words(F.col("text"))
    pairs = bigrams(words)
    wanted = [(r["license"], r["pairs"]) for r in templates.select("license", pairs.alias("pairs")).distinct().collect() if r["pairs"]]
    rows = documents.select("doc_id", F.coalesce(words, F.array().cast("array<string>")).alias("words"))
    if not wanted:
        return rows.select("doc_id", F.array().cast("array<string>").alias("licenses"), F.lit(None).cast("double").alias("similarity"))

    places: dict[str, list[Column]] = {}
    for number, (_, template) in enumerate(wanted):
        for rare in rare_bigrams(template, similarity):
            places.setdefault(rare, []).append(F.struct(F.lit(number).alias("template"), F.lit(template.index(rare)).alias("offset")))
    lookup = F.create_map(*(part for rare, found in places.items() for part in (F.lit(rare), F.array(*found))))
    known = F.array(*(
        F.struct(F.lit(name).alias("license"), F.lit(len(template)).alias("length"), F.array_distinct(F.split(F.lit("\n".join(template)), "\n")).alias("pairs"))
        for name, template in wanted
    ))

    def pair(i: Column) -> Column:
        return F.concat_ws(" ", F.get("words", i), F.get("words", i + 1))

    def stretches(i: Column) -> Column:
        """The stretches that have a rare bigram at place ``i`` where their template has it.

        Each is one number, its start times the number of templates plus that of its template.
        """
        return F.transform(lookup[pair(i)], lambda p: (i - p["offset"]).cast("bigint") * len(wanted) + p["template"])

    def compared(text: Column, template: Column, start: Column) -> Column:
        size, full = F.size(text), F.size(template["pairs"])
        # Dice is at most twice the smaller size over the sum of both.
        possible = 2 * F.least(size, full) >= similarity * (size + full)
        dice = F.when(possible, 2 * F.size(F.array_intersect(text, template["pairs"])) / (size + full)).otherwise(0.0)
        rank = F.struct((-dice).alias("unlike"), (-template["length"]).alias("shortness"), template["license"].alias("license"))
        return F.struct(start.alias("start"), rank.alias("rank"), (start + template["length"]).alias("stop"))

    def match(stretch: Column) -> Column:
        number = F.pmod(stretch, F.lit(len(wanted))).cast("int")
        template, start = known[number], ((stretch - number) / len(wanted)).cast("int")
        first = F.greatest(start, F.lit(0))
        text = F.slice("words", first + 1, start + template["length"] + 1 - first)
        return compared(F.array_distinct(bigrams(text)), template, start)

    # Single words are looked up first, as most texts have none of these.
    firsts = sorted({rare.split(" ")[0] for rare in places})
    rare = F.array_compact(F.transform("words", lambda word, i: F.when(word.isin(firsts), i)))
    rare = F.filter(rare, lambda i: pair(i).isin(list(places)))
    rows = rows.select("doc_id", "words", F.array_distinct(F.flatten(F.transform(rare, stretches))).alias("stretches"))
    rows = rows.select("doc_id", F.transform("stretches", match).alias("matches"))
    rows = rows.select("doc_id", F.array_sort(F.filter("matches", lambda m: m["rank"]["unlike"] <= -similarity)).alias("matches"))
    nothing = F.struct(F.array().alias("names"), F.lit(None).alias("last")).cast(FOUND)
    return rows.select(
        "doc_id", F.array_sort(F.aggregate("matches", nothing, choose, named)).alias("licenses"),
        (-F.array_min(F.transform("matches", lambda m: m["rank"]["unlike"]))).alias("similarity"),
    )
