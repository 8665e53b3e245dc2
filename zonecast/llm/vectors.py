"""Groups near-duplicate embeddings with an inverted multi-index.

Each half of the vectors has a codebook of its own; the two nearest codes of a
vector name its cell in a grid.  A vector is compared with the vectors in the
cells nearest to it, visited in order of distance (a multi-sequence traversal),
as many as bring the wanted recall; similarities are then computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.graph import components
from zonecast.llm.tables import written

# Vectors that the codebooks and the number of cells are fitted on, at most.
SAMPLE_ROWS = 20_000

# Vectors wanted in a cell, and rows of a cell that one task compares at once.
CELL_ROWS = 64
BLOCK_ROWS = 2048


def codebook(points: np.ndarray, size: int, turns: int = 10) -> np.ndarray:
    """Centres of ``size`` clusters (k-means from evenly spaced points)."""
    centres = points[np.linspace(0, len(points) - 1, size).astype(int)].copy()
    for _ in range(turns):
        nearest = distances(points, centres).argmin(1)
        counts = np.bincount(nearest, minlength=size)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)


def nearest_cells(first: np.ndarray, second: np.ndarray, cells: int) -> list[int]:
    """The ``cells`` nearest cells of one vector, given its distances to both codebooks."""
    a, b = np.argsort(first), np.argsort(second)
    queue, seen, found = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}, []
    while queue and len(found) < cells:
        _, i, j = heappop(queue)
        found.append(int(a[i]) * len(second) + int(b[j]))
        for k, m in ((i + 1, j), (i, j + 1)):
            if k < len(a) and m < len(b) and (k, m) not in seen:
                seen.add((k, m))
                heappush(queue, (first[a[k]] + second[b[m]], k, m))
    return found


def fit(sample: np.ndarray, rows: int, similarity: float, recall: float) -> tuple[np.ndarray, np.ndarray, int]:
    """Codebooks for ``rows`` vectors, and how many cells to visit.

    The number of cells is what finds ``recall`` of made-up neighbours that are
    just similar enough, the hardest ones to find.
    """
    half = sample.shape[1] // 2
    size = int(np.clip(round((rows / CELL_ROWS) ** 0.5), 1, min(256, len(sample))))
    books = codebook(sample[:, :half], size), codebook(sample[:, half:], size)
    draw = np.random.default_rng(0)
    some = sample[draw.permutation(len(sample))[:1000]]
    away = draw.normal(size=some.shape)
    away -= (away * some).sum(1)[:, None] * some
    away /= np.maximum(np.linalg.norm(away, axis=1), 1e-12)[:, None]
    near = similarity * some + (1 - similarity**2) ** 0.5 * away
    cells = distances(near[:, :half], books[0]).argmin(1) * size + distances(near[:, half:], books[1]).argmin(1)
    all_cells = distances(some[:, :half], books[0])[:, :, None] + distances(some[:, half:], books[1])[:, None, :]
    all_cells = all_cells.reshape(len(some), -1)
    ranks = (all_cells < all_cells[np.arange(len(some)), cells][:, None]).sum(1)
    return *books, int(np.quantile(ranks, recall)) + 1


def near_duplicates(embeddings: DataFrame, similarity: float = 0.93, recall: float = 0.97) -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``similarity``.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``.  Returns for every
    row ``vec_id``, ``n_links`` (other rows linked to it), ``component_id`` (the
    smallest ``vec_id`` that links lead to, its own included) and ``kept``, true
    for that smallest one.  Rows with a null label or id, or a vector that is
    null, zero, not finite or of another length than the first, link with none.
    Equal vectors are compared once and counted each.
    """
    size = F.size("embedding")
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (size > 0)
    usable &= F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable &= F.exists("embedding", lambda x: x != 0)
    rows = embeddings.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    good = rows.where(usable)
    distinct = good.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = written(distinct, "distinct-vectors")
    total = distinct.count()
    if not total:
        return _alone(rows)
    width = distinct.groupBy(size.alias("width")).count().orderBy(F.desc("count"), "width").first()["width"]
    distinct = distinct.where(size == width)
    share = min(1.0, SAMPLE_ROWS / total)
    chosen = distinct.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) <= int(share * (1 << 20))).limit(SAMPLE_ROWS)
    sample = np.array([r[0] for r in chosen.select("embedding").collect()] or [distinct.first()["embedding"]])
    sample /= np.linalg.norm(sample, axis=1)[:, None]
    first, second, cells = fit(sample, total, similarity, recall)
    half = width // 2

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 4096):
                part = frame.iloc[start : start + 4096]
                points = np.stack(part["embedding"].to_numpy())
                points = points / np.abs(points).max(1)[:, None]
                points /= np.linalg.norm(points, axis=1)[:, None]
                one, two = distances(points[:, :half], first), distances(points[:, half:], second)
                visits = [nearest_cells(a, b, cells) for a, b in zip(one, two, strict=True)]
                yield part.assign(embedding=list(points), cell=[v[0] for v in visits], visits=visits)

    kind = rows.schema["label"].dataType.simpleString()
    fields = f"label {kind}, id long, copies long, embedding array<double>"
    indexed = distinct.select("label", F.col("id").cast("long").alias("id"), "copies", "embedding")
    indexed = written(indexed.mapInPandas(index, f"{fields}, cell int, visits array<int>"), "indexed-vectors")

    # A crowded cell is cut into blocks, and every visitor meets each block.
    held = indexed.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    held = written(held, "cells")
    stored = indexed.join(held, ["label", "cell"]).select(
        "label", "cell", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"), "id", "copies", "embedding", F.lit(False).alias("asks")
    )
    asking = indexed.select("label", "id", "copies", "embedding", F.explode("visits").alias("cell")).join(held, ["label", "cell"]).select(
        "label", "cell", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "id", "copies", "embedding", F.lit(True).alias("asks")
    )

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        return _links(frame, similarity)

    found = stored.unionByName(asking).groupBy("label", "cell", "block").applyInPandas(compare, "id long, other long, links long")
    found = written(found, "vector-links")
    groups = components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    result = distinct.select("label", "embedding", "id", "copies").join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
    result = result.select(
        F.col("label").alias("its_label"), F.col("embedding").alias("its_embedding"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"),
    )
    same = (F.col("label") == F.col("its_label")) & (F.col("embedding") == F.col("its_embedding"))
    linked = good.where(size == width).join(written(result, "vector-groups"), same).select(
        "vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept")
    )
    return linked.unionByName(_alone(rows.where(~F.coalesce(usable & (size == width), F.lit(False)))))


def _alone(rows: DataFrame) -> DataFrame:
    return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))


def _links(frame: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """What one block of a cell and its visitors add: linked copies, and links that keep groups together.

    A pair is compared where the vector with the smaller id visits the other one.
    """
    held, asking = frame[~frame["asks"]], frame[frame["asks"]]
    if held.empty or asking.empty:
        return pd.DataFrame({"id": [], "other": [], "links": []}, dtype="int64")
    ids, copies, vectors = held["id"].to_numpy(), held["copies"].to_numpy(), np.stack(held["embedding"].to_numpy())
    leader = ids.copy()  # of each held vector's group, as far as it is known
    counts, parts = np.zeros(len(ids), np.int64), []
    for start in range(0, len(asking), BLOCK_ROWS):
        some = asking.iloc[start : start + BLOCK_ROWS]
        own, own_copies = some["id"].to_numpy(), some["copies"].to_numpy()
        linked = (np.stack(some["embedding"].to_numpy()) @ vectors.T >= similarity) & (own[:, None] < ids)
        counts += own_copies @ linked
        any_link = linked.any(1)
        parts.append((own[any_link], ids[linked.argmax(1)][any_link], (linked @ copies)[any_link]))
        # A visitor is tied to one vector it links with, and to the leaders of any
        # others that aren't in that one's group yet.
        for row in np.flatnonzero(any_link):
            met = np.flatnonzero(linked[row])
            apart = met[leader[met] != leader[met[0]]]
            if len(apart):
                olds = np.unique(leader[apart])
                parts.append((np.full(len(olds), own[row]), olds, np.zeros(len(olds), np.int64)))
                leader[np.isin(leader, olds)] = leader[met[0]]
    parts.append((ids, ids, counts))
    found = [np.concatenate(column) for column in zip(*parts, strict=True)]
    return pd.DataFrame(dict(zip(("id", "other", "links"), found, strict=True)))
