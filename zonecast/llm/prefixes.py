"""A trie of conversations: which of them begin with the same turns, and what that saves.

A conversation is laid out in blocks of columns, one turn each.  One ROLLUP over
these columns adds up all prefixes together.  The turns before a block have a key, so
blocks of long conversations go through the same ROLLUP, grouped by that key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.llm.ranks import in_order, numbered
from zonecast.llm.tables import written

# Turns in a block.
WIDTH = 8
TURNS = [f"turn_{i}" for i in range(WIDTH)]

# A prefix's key: two hashes of 64 bits, each joined by XOR from those of its turns and their positions.
KEY = ["key_1", "key_2"]

# Characters of a digest in hexadecimal; the turn's length follows it in a turn id.
DIGEST = 32

# Ids that are joined to one text before they are hashed in order.
IDS = 4096


def _mix(seed: int, position: Column, turn: Column) -> Column:
    return F.when(turn.isNull(), F.lit(0).cast("long")).otherwise(F.xxhash64(F.lit(seed), position.cast("long"), turn))


def _joined(seed: int) -> Column:
    """One half of the key of a block's own turns."""
    return reduce(Column.bitwiseXOR, (_mix(seed, F.col("block") * WIDTH + i, F.col(name)) for i, name in enumerate(TURNS)))


def blocks(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """A row for each block of each conversation: its turn ids, and the key of all turns before."""
    text, role = (F.coalesce(c, F.lit("")) for c in ("text", "role"))
    turn_id = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")), F.length(text).cast("string"))
    rows = numbered(turns.select("conv_id", "turn", turn_id.alias("id")), ["conv_id"], ["turn", "id"], "turns")
    place = F.col("rank") % WIDTH
    laid = rows.groupBy("conv_id", F.col("size").alias("length"), F.expr(f"rank div {WIDTH}").alias("block")).agg(
        *(F.max(F.when(place == i, F.col("id"))).alias(name) for i, name in enumerate(TURNS))
    )
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    laid = laid.withColumns({key: F.coalesce(F.bit_xor(_joined(seed)).over(before), F.lit(0)) for seed, key in enumerate(KEY)})
    silent = ids.join(turns.select("conv_id"), "conv_id", "left_anti").select(
        "conv_id", *(F.lit(0).cast("long").alias(c) for c in ("length", "block")),
        *(F.lit(None).cast("string").alias(name) for name in TURNS), *(F.lit(0).cast("long").alias(key) for key in KEY),
    )
    return written(laid.unionByName(silent), "blocks")


def prefixes(rows: DataFrame, sums: str) -> DataFrame:
    """``depth``, ``conv_id`` (the smallest), ``last`` (turn id), key and ``sums`` of every distinct prefix."""
    columns = ", ".join(TURNS)
    grouped = rows.sparkSession.sql(
        f"""SELECT block, {", ".join(KEY)}, {columns}, {WIDTH} - bit_count(grouping_id()) AS turns, min(conv_id) AS conv_id, {sums}
            FROM {{rows}} GROUP BY block, {", ".join(KEY)}, ROLLUP({columns})""", rows=rows)
    taken = F.array_compact(F.array(*TURNS))
    # Shorter conversations leave columns empty; a later block's own start is the end of the block before.
    real = grouped.where((F.size(taken) == F.col("turns")) & ((F.col("turns") > 0) | (F.col("block") == 0)))
    others = [c for c in grouped.columns if c not in (*TURNS, *KEY, "block", "turns")]
    return real.select(
        (F.col("block") * WIDTH + F.col("turns")).alias("depth"), *others, F.try_element_at(taken, F.lit(-1)).alias("last"),
        *(F.col(key).bitwiseXOR(_joined(seed)).alias(key) for seed, key in enumerate(KEY)),
    )


def _digests(ends: DataFrame) -> DataFrame:
    """The SHA-256 of each prefix's ``conv_id`` list, ascending and comma-joined.

    Lists of any length are hashed piece by piece, ``IDS`` ids at a time.
    """
    laid = in_order(ends, [*KEY, "conv_id"], "ends")
    pieces = laid.groupBy(*KEY, F.expr(f"place div {IDS}").alias("piece")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")
    )

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for frame in frames:
            done = []
            for *key, ids in frame[[*KEY, "ids"]].itertuples(index=False):
                if key == current:
                    state.update(b"," + ids.encode())
                    continue
                if current:
                    done.append((*current, state.hexdigest()))
                current, state = key, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*KEY, "ends_sha256"])
        if current:
            yield pd.DataFrame([(*current, state.hexdigest())], columns=[*KEY, "ends_sha256"])

    ordered = pieces.repartition(*KEY).sortWithinPartitions(*KEY, "piece")
    return ordered.mapInPandas(hashed, "key_1 long, key_2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """A row for every distinct sequence of first turns, the empty one included.

    ``turns`` has an integer ``conv_id``, ``turn``, ``role`` and ``text``; ``ids`` names all conversations, in
    case some have no turns.  A node is told by ``conv_id``, the smallest conversation that begins with it, and
    ``depth``.  The other columns are ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens``
    (text of a prefix that others repeat, in characters) of its subtree, and ``ends_sha256`` (of the
    conversations that end there).

    Turns are in order of ``turn``, nulls first, and equal ones in an order fixed by their content.
    A null role or text is empty.  Rows without ``conv_id`` belong to no conversation.
    """
    turns = turns.where("conv_id IS NOT NULL")
    ids = (turns if ids is None else ids).select("conv_id").where("conv_id IS NOT NULL").distinct()
    rows = blocks(turns, ids)
    nodes = prefixes(rows, "count(*) AS n_convs, max(length) AS longest")
    saved = (F.col("n_convs") - 1) * F.coalesce(F.substring("last", DIGEST + 1, 20).cast("long"), F.lit(0))
    last = [F.when(F.col("depth") > 0, _mix(seed, F.col("depth") - 1, F.col("last"))).otherwise(F.lit(None)) for seed in range(2)]
    nodes = written(nodes.select(
        "depth", "conv_id", "n_convs", *KEY, saved.alias("saved"), (F.col("longest") == F.col("depth")).cast("long").alias("leaf"),
        *(F.col(key).bitwiseXOR(mixed).alias(f"parent_{key}") for key, mixed in zip(KEY, last, strict=True)),
    ), "prefixes")

    # The smallest conversation of a node is also that of one node at each greater depth it
    # reaches.  So a subtree's sum is that of all its conversations' own nodes, less those above it.
    own = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.sum("leaf").alias("leaf"))
    sums = prefixes(written(rows.join(own, "conv_id", "left"), "own-nodes"), "sum(saved) AS saved_below, sum(leaf) AS n_leaves")
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    parents = nodes.select(F.col("conv_id").alias("parent_conv_id"), *(F.col(key).alias(f"parent_{key}") for key in KEY))
    found = written(nodes.withColumn("above", F.coalesce(F.sum("saved").over(above), F.lit(0))).join(
        parents, [f"parent_{key}" for key in KEY], "left"
    ), "nodes")
    children = found.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    final = (F.col("length") == 0) | (F.col("block") == F.expr(f"(length - 1) div {WIDTH}"))
    ends = rows.where(final).select("conv_id", *(F.col(key).bitwiseXOR(_joined(seed)).alias(key) for seed, key in enumerate(KEY)))
    return found.join(sums.select("conv_id", "depth", "saved_below", "n_leaves"), ["conv_id", "depth"]).join(
        children, ["conv_id", "depth"], "left"
    ).join(_digests(ends), KEY, "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
        (F.col("saved_below") - F.col("above")).alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
