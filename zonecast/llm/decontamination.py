"""Finds benchmark passages in documents by winnowed fingerprints.

A window is a run of ``window`` benchmark words.  Of the hashes of all word
runs of length ``GRAM`` inside a window the smallest is its fingerprint, on
both sides, so a shared window always shares a fingerprint.  Neighbouring windows
mostly have the same one, so a document keeps it only where it changes.  These
fingerprints are joined; each hit is then extended to the windows it stands for, which
must agree in every word.  All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.llm.tables import written

# Words are runs of lower-case letters, digits and anything outside ASCII.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Words in a hashed run.
GRAM = 5

# Benchmarks are broadcast if their distinct windows name up to this many items in all.
BROADCAST_ITEMS = 500_000


def words_of(text: Column) -> Column:
    """The words of a text, A-Z in lower case; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), GAP), "")


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """How much of each document stands in a benchmark.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id``
    and ``text``; other columns are ignored.  A document word is hit if it lies
    in a run of words that is also a window of an item; an item with fewer
    words than ``window`` is one window.

    Returns for every document row ``doc_id``, ``text_hash`` (Spark's xxhash64 of
    the text), ``n_words``, ``n_hit`` and ``items``, the sorted distinct ids (as strings) of the items whose windows
    occur.  Null and empty texts have no words and no hits, items without words
    occur nowhere, and repeated rows get a result each.
    """
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
    counts = rows.select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"))
    rows = rows.select("doc_id", "text_hash", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    windows = written(_benchmark_windows(benchmark, window), "benchmark-windows")
    none = F.array().cast("array<string>")
    hits = None
    for size in sorted(r[0] for r in windows.select("size").distinct().collect()):  # at most ``window`` values
        found = _hits(rows, windows.where(F.col("size") == size), size)
        hits = found if hits is None else hits.unionByName(found)
    if hits is None:
        return counts.select("doc_id", "text_hash", "n_words", F.lit(0).cast("long").alias("n_hit"), none.alias("items"))
    hits = hits.groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    hits = hits.select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), _covered("spans").alias("n_hit"), "items")
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash"))
    return counts.join(hits, same, "left").select(
        "doc_id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", none).alias("items")
    )


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Each distinct window: its size, its words' hashes and the items that have it."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words"))
    items = items.where(F.size("words") > 0).withColumn("size", F.least(F.size("words"), F.lit(window)))
    starts = items.select("item_id", "words", "size", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("size"))).alias("at"))
    runs = starts.select("item_id", "size", F.slice("words", F.col("at") + 1, F.col("size")).alias("run"))
    return runs.groupBy("size", "run").agg(F.collect_set("item_id").alias("items")).select(
        "size", F.transform("run", lambda w: F.xxhash64(w)).alias("hashes"), "items"
    )


def _run_hash(at: Column, size: int, *seed: Column) -> Column:
    """One hash for the ``size`` words from ``at`` on."""
    return F.xxhash64(*seed, *(F.get("hashes", at + j) for j in range(size)))


def _places(count: Column) -> Column:
    """0 to ``count`` less one; none if it isn't positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def _with_prints(rows: DataFrame, size: int) -> DataFrame:
    """``rows`` with ``prints``, the fingerprint of the window at each place.

    Each step is a column of its own, since Spark would work it out anew for every place otherwise.
    """
    gram = min(GRAM, size)
    if gram == 1:
        rows = rows.withColumn("grams", F.transform("hashes", lambda h: F.xxhash64(h)))
    else:
        rows = rows.withColumn("grams", F.transform(_places(F.size("hashes") - gram + 1), lambda at: _run_hash(at, gram)))
    if size == gram:
        return rows.withColumnRenamed("grams", "prints")
    inside = range(size - gram + 1)
    return rows.withColumn("prints", F.transform(_places(F.size("hashes") - size + 1), lambda at: F.least(*(F.get("grams", at + i) for i in inside)))).drop("grams")


def _hits(rows: DataFrame, windows: DataFrame, size: int) -> DataFrame:
    """Where windows of one size occur: document, start and end, items."""

    def whole(place: Column) -> Column:
        # Two hashes of all words of the window: 128 bits in place of the words.
        return F.struct(_run_hash(place, size).alias("one"), _run_hash(place, size, F.lit(1)).alias("two"))

    windows = _with_prints(windows, size).select(F.get("prints", F.lit(0)).alias("print"), whole(F.lit(0)).alias("run"), "items")
    prints = windows.select("print").distinct()
    if windows.agg(F.sum(F.size("items"))).first()[0] <= BROADCAST_ITEMS:
        windows, prints = F.broadcast(windows), F.broadcast(prints)
    changes = F.filter(_places(F.size("prints")), lambda at: (at == 0) | (F.get("prints", at) != F.get("prints", at - 1)))
    places = _with_prints(rows, size).withColumn("changes", changes)
    spans = F.transform("changes", lambda at, i: F.struct(
        at.alias("at"), (F.coalesce(F.get("changes", i + 1), F.size("prints")) - at).alias("n"), F.get("prints", at).alias("print"),
    ))
    # The outer form keeps Spark from testing the array first, which would
    # split and hash every text twice.
    places = places.select("doc_id", "text_hash", "hashes", F.explode_outer(spans).alias("span")).select(
        "doc_id", "text_hash", "span.*", F.slice("hashes", F.col("span.at") + 1, F.col("span.n") + size - 1).alias("hashes")
    )
    near = places.join(prints, "print", "left_semi").select("doc_id", "text_hash", "at", "hashes", F.explode(_places(F.col("n"))).alias("i"))
    near = near.select("doc_id", "text_hash", (F.col("at") + F.col("i")).alias("start"), whole(F.col("i")).alias("run"))
    return near.join(windows.select("run", "items"), "run").select(
        "doc_id", "text_hash", "start", (F.col("start") + size).alias("end"), "items"
    )


def _covered(spans: str) -> Column:
    """Number of places inside sorted spans, counting each once."""
    state = F.struct(F.lit(0).alias("upto"), F.lit(0).alias("total"))
    return F.aggregate(
        spans, state,
        lambda s, x: F.struct(
            F.greatest(s["upto"], x["end"]).alias("upto"),
            (s["total"] + F.greatest(F.lit(0), x["end"] - F.greatest(s["upto"], x["start"]))).alias("total"),
        ),
        lambda s: s["total"],
    )
