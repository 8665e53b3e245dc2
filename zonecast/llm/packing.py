"""Packs tokenised documents into sequences of a fixed size.

Sequences are planned on the number of pieces of each length, a table no longer
than a sequence, so one plan holds for any number of documents.  The plan comes
from bin completion: around the longest piece left, fillings that no other
filling dominates are tried, those with least waste first, and a branch ends when
its waste rules out fewer sequences than the best plan so far, at first best fit.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from zonecast.llm.tables import exact_ids, written
from zonecast.llm.token_counts import SPLIT, byte_letters, read_vocabulary

# Fillings and branches looked at before the best plan so far is taken.
SEARCH_STEPS = 50_000

Plan = list[tuple[tuple[int, ...], int]]  # the lengths in a sequence, and how many sequences are filled so


class Encoder:
    """Token ids of texts by a byte-level BPE vocabulary.

    Its tokens have to be numbered in the order of their merges, as usual: then the id of
    a pair's token tells which pair comes first, and no table of merges is needed.
    """

    def __init__(self, path: str) -> None:
        spec = read_vocabulary(path)
        ids = spec["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        made = [ids[a + b] for a, b in merges]
        if made != sorted(made):
            raise ValueError(f"the tokens of {path} aren't numbered in the order of their merges")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        codes = {letter: byte for byte, letter in enumerate(byte_letters())}
        ranks = {bytes(codes[c] for c in token): i for token, i in ids.items() if token not in special}
        self.path = path
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a run of white space too long for its split pattern
            return np.array(Tokenizer.from_file(self.path).encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a file, made once in each Python worker; it remembers no texts."""
    return Encoder(path)


def best_fit(counts: dict[int, int], size: int) -> Plan:
    """Pieces from the longest down, each into the fullest sequence that holds it.

    Sequences filled alike are kept as one entry, so the work depends on the
    number of lengths and not on the number of pieces.
    """
    rooms: list[int] = []
    filled: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length, left in sorted(counts.items(), reverse=True):
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                lengths, n = filled[room].pop()
                if not filled[room]:
                    del filled[room], rooms[at]
            else:
                room, lengths, n = size, (), left
            each = min(room // length, left)
            used = min(n, left // each)
            for now, these, many in ((room - each * length, lengths + (length,) * each, used), (room, lengths, n - used)):
                if many and these:
                    if now not in filled:
                        insort(rooms, now)
                    filled[now].append((these, many))
            left -= each * used
    return [entry for entries in filled.values() for entry in entries]


def fillings(counts: dict[int, int], room: int, waste: int) -> Iterator[tuple[int, ...] | None]:
    """Sets of free pieces that leave at most ``waste`` of ``room``, least waste first.

    Leaves out sets that another one dominates.  Yields None after each step
    without a result, so that the caller can count steps.
    """
    lengths = sorted(x for x, n in counts.items() if n)
    for spare in range(min(waste, room) + 1):
        stack: list[tuple[tuple[int, ...], int]] = [((), room - spare)]
        while stack:
            chosen, need = stack.pop()
            yield None
            if not need and not _dominated(chosen, lengths, counts, spare):
                yield chosen
            for x in lengths[: bisect_right(lengths, min((need, *chosen[-1:])))] if need else ():
                if counts[x] > chosen.count(x) and (x == need or need - x >= lengths[0]):
                    stack.append(((*chosen, x), need - x))


def _dominated(chosen: tuple[int, ...], lengths: list[int], counts: dict[int, int], spare: int) -> bool:
    """Whether a free piece fits beside the chosen ones, or in place of one or two shorter ones."""
    own = Counter(chosen)
    places = {(0, 1), *((x, x + 1) for x in own), *((x + y, x + y) for i, x in enumerate(chosen) for y in chosen[i + 1 :])}
    return any(
        counts[x] > own[x]
        for freed, least in places
        for x in lengths[bisect_left(lengths, least) : bisect_right(lengths, freed + spare)]
    )


def plan_sequences(counts: dict[int, int], size: int, steps: int = SEARCH_STEPS) -> Plan:
    """How to fill as few sequences of ``size`` as the search finds.

    ``counts`` has the number of pieces of each length from 1 to ``size``.  The
    plan is proven best if the search ends within ``steps``; else it is the best
    one met, never worse than best fit.
    """
    best = best_fit(counts, size)
    total = sum(x * n for x, n in counts.items())
    used = sum(n for _, n in best)

    def node(left: dict[int, int], lost: int, plan: tuple | None) -> tuple:
        largest = max(left)
        others = left | {largest: left[largest] - 1}
        return left, lost, plan, largest, fillings(others, size - largest, (used - 1) * size - total - lost)

    stack = [node(counts, 0, None)] if counts else []
    while stack and steps and (used - 1) * size >= total:
        steps -= 1
        left, lost, plan, largest, options = stack[-1]
        filling = next(options, False)
        if filling is False:
            stack.pop()
        if not isinstance(filling, tuple):
            continue
        lengths = Counter((largest, *filling))
        waste = size - largest - sum(filling)
        most = min(left[x] // k for x, k in lengths.items())
        for copies in sorted({1, most}):  # the branch entered last is followed first
            if total + lost + copies * waste > (used - 1) * size:
                continue
            rest = {x: n - copies * lengths[x] for x, n in left.items() if n > copies * lengths[x]}
            entry = (plan, ((largest, *filling), copies))
            if rest:
                stack.append(node(rest, lost + copies * waste, entry))
                continue
            best = []
            while entry:
                entry, step = entry
                best.append(step)
            used = sum(n for _, n in best)
    return best


def pack(documents: DataFrame, tokenizer: str, size: int = 1024, end: int = 2) -> DataFrame:
    """Every document's tokens, placed in sequences of at most ``size`` tokens.

    A document's tokens are those of the tokenizer file at ``tokenizer`` (a path
    that every executor can read) and then the id ``end``; a null text counts as
    empty.  Only a longer document is cut, into pieces of ``size`` tokens of
    which the first may be shorter.  Repeated rows are packed each.

    Returns a row for each piece: ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's tokens before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit numbers), ``sequence_id`` and ``offset`` (its place
    there; sequences have no gaps).
    """
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part, seen = encoder(tokenizer).ids, TaskContext.get().partitionId(), Counter()
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True):
                ids = np.append(encode(text or ""), end).astype("<u4")
                bounds = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
                for k, (start, stop) in enumerate(pairwise(bounds)):
                    length = stop - start
                    rows.append((doc_id, k, start, length, zlib.crc32(ids[start:stop]), part, seen[length]))
                    seen[length] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])

    rows = documents.select("doc_id", "text")
    fields = "doc_id string, piece int, start long, length long, ids_crc32 long"
    pieces = written(exact_ids(rows).mapInPandas(cut, f"{fields}, part int, nth long"), "pieces")

    # A piece's number among all of its length: those in earlier parts, then its own.
    per_part = pieces.groupBy("length", "part").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    per_part = written(per_part.select("length", "part", before.alias("before"), "count"), "piece-counts")
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # ``size`` rows
    slots = _slots(plan_sequences(counts, size))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, sequences, offsets = slots
        for frame in frames:
            key = (frame["length"].to_numpy() << RANK_BITS) + frame["before"].to_numpy() + frame["nth"].to_numpy()
            at = np.searchsorted(keys, key, side="right") - 1
            frame["sequence_id"], frame["offset"] = sequences[at] + key - keys[at], offsets[at]
            yield frame[["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]]

    numbered = pieces.join(per_part.drop("count"), ["length", "part"])
    placed = numbered.mapInPandas(place, f"{fields}, sequence_id long, offset long")
    return placed.withColumn("doc_id", placed["doc_id"].cast(rows.schema["doc_id"].dataType))


# Room for a piece's number beside its length in one 64-bit key.
RANK_BITS = 44


def _slots(plan: Plan) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each place in the plan: the first piece that goes there, its sequence and offset.

    Pieces of one length are dealt to its places in order.
    """
    rows, taken, sequence = [], Counter(), 0
    for lengths, copies in plan:
        offset = 0
        for x in lengths:
            rows.append(((x << RANK_BITS) + taken[x], sequence, offset))
            taken[x] += copies
            offset += x
        sequence += copies
    table = np.array(sorted(rows), np.int64).reshape(-1, 3)
    return table[:, 0], table[:, 1], table[:, 2]
