"""Removes passages that an earlier document already has.

A passage of ``window`` words that stands in two documents is found by anchors:
hashes of shorter runs that start at a difference cover, places modulo a period
chosen so that any two documents, however their words are numbered, have a common
place inside the passage.  Only around anchors that several documents share are
whole windows hashed and compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.tables import joinable, written

# Difference covers by period: every difference modulo the period occurs between two places.
COVERS = {1: (0,), 7: (1, 2, 4), 13: (0, 1, 3, 9), 21: (3, 6, 7, 12, 14), 31: (1, 5, 11, 24, 25, 27)}

# Multiplier of the rolling hash, odd so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15 | 1

# Word hashes remembered by a task; bounds its memory only.
CACHE_WORDS = 100_000


class WordHashes(dict):
    """Hashes of words.  Each task has its own, which goes when the task ends."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > CACHE_WORDS:
            self.clear()
        return np.array(list(map(self.__getitem__, words)), np.uint64)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def hash_runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; equal runs have equal hashes anywhere."""
    n = len(hashes)
    if n < size:
        return np.empty(0, np.int64)
    room = 1 << n.bit_length()
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * _powers(BASE, room)[:n], out=sums[1:])
    runs = (sums[size:] - sums[:-size]) * _powers(pow(BASE, -1, 1 << 64), room)[: n - size + 1]
    return (runs ^ (runs >> np.uint64(32))).view(np.int64)


def anchors(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a text's anchors start, and their hashes; none in texts shorter than a window."""
    if len(hashes) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    period = _period(window)
    runs = hash_runs(hashes, window - period + 1)
    at = np.flatnonzero(np.isin(np.arange(len(runs)) % period, COVERS[period]))
    return at, runs[at]


def _period(window: int) -> int:
    """The longest period that leaves anchors of a third of the window or more."""
    return max(p for p in COVERS if p == 1 or 3 * (window - p + 1) >= window)


def split_words(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, in UTF-8."""
    return (text or "").encode("utf-8", "replace").split()


def remove_repeats(documents: DataFrame, window: int = 50) -> DataFrame:
    """Every document without the passages that a document with a smaller id has.

    A word is removed if a run of ``window`` words around it, in the text as
    given, also stands in a document with a smaller ``doc_id``.  Returns for
    every row ``doc_id``, ``text_hash`` (Spark's xxhash64 of the text given),
    ``n_words``, ``n_removed`` and ``kept``, the words left, joined by one space.  Null and empty texts have no words.  Rows with the same
    ``doc_id`` don't remove each other's words; a null ``doc_id`` counts as larger
    than all.
    """
    found = cut_repeats(documents.select("doc_id", "text"), window)
    return found.select("document.doc_id", F.xxhash64("document.text").alias("text_hash"), "n_words", "n_removed", "kept")


def cut_repeats(documents: DataFrame, window: int = 50) -> DataFrame:
    """As ``remove_repeats``, with each whole row of ``documents`` in a column ``document``."""
    # A null id is compared as the largest long.
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("rank")
    docs = documents.select(rank, "text")

    def mark(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for frame in frames:
            found = [np.unique(anchors(known.of(split_words(t)), window)[1]) for t in frame["text"]]
            yield pd.DataFrame({"anchor": np.concatenate(found), "rank": np.repeat(frame["rank"].to_numpy(), [len(f) for f in found])})

    marks = written(docs.mapInPandas(mark, "anchor long, rank long"), "anchors")
    shared = marks.groupBy("anchor").agg(F.min("rank").alias("low"), F.max("rank").alias("high")).where("low < high").select("anchor")
    shared = marks.join(joinable(written(shared, "shared-anchors")), "anchor", "left_semi")
    near = written(shared.groupBy("rank").agg(F.collect_set("anchor").alias("anchors")), "anchored-documents")

    def whole(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for frame in frames:
            found = [_near_windows(known.of(split_words(t)), a, window) for t, a in zip(frame["text"], frame["anchors"], strict=True)]
            yield pd.DataFrame({"run": np.concatenate(found), "rank": np.repeat(frame["rank"].to_numpy(), [len(f) for f in found])})

    windows = written(docs.join(near, "rank").mapInPandas(whole, "run long, rank long"), "windows")
    first = windows.groupBy("run").agg(F.min("rank").alias("low"), F.max("rank").alias("high")).where("low < high")
    repeats = windows.join(joinable(written(first.select("run", "low"), "first-windows")), "run").where("low < rank")
    repeats = written(repeats.groupBy("rank").agg(F.collect_set("run").alias("runs")), "repeats")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            document, runs = batch.column("document"), batch.column("runs").to_pandas()
            rows = [_without(split_words(t), r, window, known) for t, r in zip(document.field("text").to_pylist(), runs, strict=True)]
            n_words, n_removed, kept = zip(*rows, strict=True) if rows else ((), (), ())
            columns = [document, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["document", "n_words", "n_removed", "kept"])

    whole_rows = documents.select(rank, F.struct("*").alias("document"))
    rows = whole_rows.join(repeats, "rank", "left").select("document", "runs")
    schema = rows.select("document").schema.add("n_words", "long").add("n_removed", "long").add("kept", "string")
    return rows.mapInArrow(clean, schema)


def _near_windows(hashes: np.ndarray, shared: np.ndarray, window: int) -> np.ndarray:
    """The distinct windows of a text that hold one of the shared anchors."""
    at, found = anchors(hashes, window)
    at = at[np.isin(found, shared)]
    runs = hash_runs(hashes, window)
    # An anchor lies in the windows that start up to a period less one before it.
    near = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(near, np.maximum(at - _period(window) + 1, 0), 1)
    np.add.at(near, at + 1, -1)
    return np.unique(runs[np.cumsum(near)[: len(runs)] > 0])


def _without(words: list[bytes], repeated: np.ndarray | None, window: int, known: WordHashes) -> tuple[int, int, str]:
    if repeated is None or not len(repeated):
        return len(words), 0, b" ".join(words).decode()
    at = np.flatnonzero(np.isin(hash_runs(known.of(words), window), repeated))
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + window, -1)
    kept = [w for w, c in zip(words, np.cumsum(covered), strict=False) if not c]
    return len(words), len(words) - len(kept), b" ".join(kept).decode()
