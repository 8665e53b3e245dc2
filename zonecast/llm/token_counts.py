"""Counts tokens of a byte-level BPE vocabulary with numpy.

Texts are cut where no token can cross, each distinct piece is merged once, and
all pieces of a batch are merged together: they lie end to end in one array, and
every turn joins the lowest-ranked pair of each piece wherever that piece has it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from zonecast.llm.tables import exact_ids

# White space as the vocabulary's split pattern understands it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# A token never runs from a visible character into white space, so a text can be
# cut before every run of white space.
CHUNK = re.compile(rf"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

# The public split pattern of byte-level vocabularies.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECE = regex.compile(SPLIT)

# Characters handled at a time, and chunks remembered between them; both bound
# the memory of a task and leave the counts as they are.
BATCH_CHARS = 1_000_000
CACHE_CHUNKS = 300_000

UNRANKED = np.iinfo(np.int32).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes, in order,
    for the characters from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in visible else next(others)) for b in range(256)]


class ChunkTable:
    """Remembers what ``measure`` gives for the chunks of texts."""

    def __init__(self, measure: Callable[[list[str]], list]) -> None:
        self.measure = measure
        self.plain: dict[str, object] = {}
        self.spaced: dict[str, object] = {}  # keyed without the space before the chunk

    def of(self, texts: list[str]) -> list[list]:
        """For each text what its chunks gave, in order."""
        if len(self.plain) + len(self.spaced) > CACHE_CHUNKS:
            self.plain.clear()
            self.spaced.clear()
        parted = [_chunks(text) for text in texts]
        for known, part, before in ((self.plain, 0, ""), (self.spaced, 1, " ")):
            new = list(set().union(*(parts[part] for parts in parted)).difference(known))
            known.update(zip(new, self.measure([c if c[0] == "\n" else before + c for c in new]), strict=True))
        return [[*map(self.plain.__getitem__, plain), *map(self.spaced.__getitem__, spaced)] for plain, spaced in parted]


def _chunks(text: str) -> tuple[list[str], list[str]]:
    """The chunks of a text: as they are, then those written without the space before them."""
    parts = text.replace("\n", " \n").split(" ")
    # Printable text has no white space but the space; without empty parts each
    # space and line end stands alone, and splitting there is enough.
    if "" not in parts and "\n" not in parts and text.replace("\n", "").isprintable():
        return parts[:1], parts[1:]
    return CHUNK.findall(text), []


def read_vocabulary(path: str) -> dict:
    """A tokenizer file, if it is a plain byte-level BPE vocabulary."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    before, model = spec["pre_tokenizer"] or {}, spec["model"]
    plain = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
    if model["type"] != "BPE" or not plain or spec["normalizer"] or model.get("ignore_merges"):
        raise ValueError(f"{path} isn't a plain byte-level BPE vocabulary")
    return spec


class MergeTable:
    """Pair ranks of a tokenizer file, and token counts by them."""

    def __init__(self, path: str) -> None:
        spec = read_vocabulary(path)
        model = spec["model"]
        ids = model["vocab"]
        self.specials = [t["content"] for t in spec["added_tokens"]]
        self.bytes = np.array([ids[c] for c in byte_letters()], np.int64)
        self.width = max(ids.values()) + 1
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([ids[a] * self.width + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.joined = np.array([ids[a + b] for a, b in pairs], np.int64)  # by rank

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], UNRANKED)

    def merged_sizes(self, pieces: list[bytes]) -> np.ndarray:
        """How many symbols are left of each non-empty piece when no pair has a rank."""
        result = np.array([len(p) for p in pieces], np.int64)
        live, sizes = np.arange(len(pieces)), result.copy()
        symbols = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        while len(live):
            ends = np.cumsum(sizes)
            ranks = np.full(len(symbols), UNRANKED, np.int32)
            ranks[:-1] = self.rank(symbols[:-1], symbols[1:])
            ranks[ends - 1] = UNRANKED
            lowest = np.minimum.reduceat(ranks, ends - sizes)
            at = np.flatnonzero((ranks == np.repeat(lowest, sizes)) & (ranks != UNRANKED))
            # In a run of one repeated symbol every second pair overlaps the one before.
            first = np.r_[True, np.diff(at) > 1][: len(at)]
            at = at[(np.arange(len(at)) - np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))) % 2 == 0]
            symbols[at] = self.joined[ranks[at]]
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            owner = np.searchsorted(ends, at, side="right")
            sizes = sizes - np.bincount(owner, minlength=len(sizes))
            done = lowest == UNRANKED
            result[live[done]] = sizes[done]
            kept &= np.repeat(~done, np.diff(ends, prepend=0))
            symbols, live, sizes = symbols[kept], live[~done], sizes[~done]
        return result

    def learn(self, chunks: list[str]) -> list[int]:
        """The number of tokens of each chunk."""
        split = [PIECE.findall(c) for c in chunks]
        pieces = list({p for found in split for p in found})
        sizes = dict(zip(pieces, self.merged_sizes([p.encode("utf-8", "replace") for p in pieces]).tolist(), strict=True))
        return [sum(map(sizes.__getitem__, found)) for found in split]

    def count(self, texts: list[str], chunks: ChunkTable) -> list[int]:
        """The number of tokens of each text; a special string counts as one."""
        result = []
        special = re.compile("|".join(map(re.escape, self.specials)) or r"(?!)")
        parts = [special.split(text) if any(s in text for s in self.specials) else [text] for text in texts]
        counts = iter(map(sum, chunks.of([p for found in parts for p in found])))
        for found in parts:
            result.append(sum(next(counts) for _ in found) + len(found) - 1)
        return result


@lru_cache(maxsize=2)
def merge_table(path: str) -> MergeTable:
    """The table of a file, read once in each Python worker."""
    return MergeTable(path)


def in_batches(texts: Iterable[str], chars: int = BATCH_CHARS) -> Iterator[list[str]]:
    """The texts in lists of about ``chars`` characters, in order."""
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        size += len(text)
        if size >= chars:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def count_tokens(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can
    read.  No token is added at either end.  A null text counts as empty and has
    none; repeated rows are counted each; other columns are ignored.
    """

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = merge_table(tokenizer)
        chunks = ChunkTable(table.learn)  # goes when the task ends
        for frame in frames:
            texts = frame["text"].fillna("")
            frame["n_bytes"] = [len(t.encode("utf-8", "replace")) for t in texts]
            frame["n_tokens"] = [n for batch in in_batches(texts) for n in table.count(batch, chunks)]
            yield frame[["doc_id", "n_bytes", "n_tokens"]]

    rows = documents.select("doc_id", "text")
    found = exact_ids(rows).mapInPandas(counted, "doc_id string, n_bytes long, n_tokens long")
    return found.withColumn("doc_id", found["doc_id"].cast(rows.schema["doc_id"].dataType))
