"""Groups near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits are found by multi-index hashing: the bits
are cut into segments, so that a close pair differs in at most ``radius`` bits of
some segment.  Every fingerprint is stored under its segments and looked up under
all values within that radius of them; full distances decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.graph import components
from zonecast.llm.tables import exact_ids, joinable, written

# Seed of the shingle hashes.
SEED = 42

# A-Z to a-z on bytes; other UTF-8 bytes stay.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

# Which bits, highest first, each byte value has.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str, words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words."""
    found = text.encode("utf-8", "replace").translate(LOWER).split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(words, len(found)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends, strict=False)], ">u8")
    columns = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(columns[:, i], minlength=256) @ BITS for i in range(8)])
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (64 bits in a signed long) of every row."""

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["fingerprint"] = np.array([fingerprint(t or "", words) for t in frame["text"]], np.int64)
            yield frame[["doc_id", "text_hash", "fingerprint"]]

    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    found = exact_ids(rows).mapInPandas(hashed, "doc_id string, text_hash long, fingerprint long")
    return found.withColumn("doc_id", found["doc_id"].cast(rows.schema["doc_id"].dataType))


def near_duplicates(documents: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """The group of near duplicates of every document.

    Texts are cut at ASCII white space, A-Z in lower case, and fingerprinted by
    shingles of ``words`` words.  Fingerprints link if at most ``max_bits`` bits
    differ; documents in one chain of links are one group.

    Returns for every row ``doc_id``, ``text_hash`` (Spark's xxhash64 of the text),
    ``fingerprint`` (16 hex digits), ``component_id``, the smallest ``doc_id`` of its
    group, and ``is_first``.  That is true for one document of each group: the one with
    the smallest ``doc_id``, nulls last, and of equal ids the smallest ``text_hash``.
    Null and empty texts have fingerprint zero and link like others.  Repeated rows
    keep a row each; a null ``doc_id`` is grouped but names no group.
    """
    rows = written(fingerprints(documents, words), "fingerprints")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    distinct = written(rows.groupBy("fingerprint").agg(F.min(key).alias("first"), F.count("*").alias("copies")), "distinct-fingerprints")
    groups = components(close_pairs(distinct, max_bits))
    named = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    named = written(named, "grouped-fingerprints")
    smallest = named.groupBy("component").agg(F.min("first").alias("first"))
    labels = written(named.drop("first").join(joinable(smallest, named.count()), "component").select("fingerprint", "first"), "fingerprint-groups")
    return rows.join(joinable(labels), "fingerprint").select(
        "doc_id", "text_hash", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"), (key == F.col("first")).alias("is_first"),
    )


def segments(rows: int, max_bits: int) -> list[tuple[int, int]]:
    """Where to cut the bits for so many fingerprints: (lowest bit, width) of each segment.

    Fewer, wider segments need more look-ups but meet fewer strangers.
    """

    def cost(n: int) -> float:
        values = sum(len(_flips(width, max_bits // n)) for _, width in _cuts(n))
        return values * (1 + 0.1 * rows / 2 ** (64 // n))

    return _cuts(min(range(2, max(3, max_bits + 1)), key=cost))


def _cuts(n: int) -> list[tuple[int, int]]:
    bounds = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(bounds, bounds[1:], strict=False)]


def _flips(width: int, radius: int) -> list[int]:
    """All ways to flip up to ``radius`` of ``width`` bits."""
    return [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]


def close_pairs(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints within ``max_bits`` bits into groups.

    ``distinct`` has each ``fingerprint`` once, with its number of ``copies``.
    Fingerprints that share a segment are first linked to its most copied one, if
    close enough.  The full search then only returns pairs that this has not
    grouped yet, so a crowd of near copies doesn't return all of its pairs.
    """
    count = distinct.count()
    cuts = segments(count, max_bits)
    masks = [((1 << width) - 1) << low for low, width in cuts]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]

    def close(a: str, b: str):
        return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits

    def stored(rows: DataFrame) -> DataFrame:
        parts = F.array(*(F.struct(F.lit(i).alias("segment"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("value")) for i, m in enumerate(signed)))
        return rows.select("*", F.inline(parts))

    centres = stored(distinct).groupBy("segment", "value").agg(F.max_by("fingerprint", F.struct("copies", "fingerprint")).alias("centre"))
    stars = stored(distinct).join(joinable(written(centres, "centres"), count * len(cuts)), ["segment", "value"]).where(close("fingerprint", "centre"))
    stars = written(stars.select(F.col("fingerprint").alias("a"), F.col("centre").alias("b")).where("a <> b").distinct(), "stars")
    groups = components(stars)
    rows = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("grouped")
    )
    rows = written(rows, "starred-fingerprints")

    balls = ", ".join(
        f"struct({i} AS segment, {signed[i]}L AS mask, {f - (1 << 64) if f >> 63 else f}L AS flip)"
        for i, (low, width) in enumerate(cuts)
        for f in (flip << low for flip in _flips(width, max_bits // len(cuts)))
    )
    asked = rows.select(F.col("fingerprint").alias("a"), F.col("grouped").alias("group_a"), F.expr(f"inline(array({balls}))")).select(
        "a", "group_a", "segment", F.col("a").bitwiseAND(F.col("mask")).bitwiseXOR(F.col("flip")).alias("value")
    )
    held = stored(rows).select(F.col("fingerprint").alias("b"), F.col("grouped").alias("group_b"), "segment", "value")
    same = (asked["segment"] == held["segment"]) & (asked["value"] == held["value"])
    # Every fingerprint asks under many values, so neither side fits one machine.
    rest = asked.join(held.hint("merge"), same & (F.col("a") < F.col("b")) & (F.col("group_a") != F.col("group_b")) & close("a", "b"))
    return stars.unionByName(rest.select("a", "b"))
