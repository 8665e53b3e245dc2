"""A Merkle manifest of documents: one digest vouches for all of them.

The documents of a source are the leaves of a tree, and the tops of these trees
are the leaves of one more.  Runs of three nodes become the digest of their
digests, until one is left.  A store maps digests to what lies below them.  To prove
a document, its place is followed down from the root; the nodes passed by on the way
are what a reader needs to work out the root from the document alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.llm.ranks import numbered
from zonecast.llm.tables import written

# Nodes that become one, and levels below a digest that its record in the store holds.
RUN = 3
LEVELS = 4
PAGE = RUN**LEVELS

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf(fields: list[Column]) -> Column:
    """The digest of a record.  Each value follows its length, so no two records read alike."""
    texts = [field.cast("string") for field in fields]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)))


def _parents(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / RUN).cast("int"))
    return F.transform(runs, lambda i: digest(F.array_join(F.slice(nodes, i * RUN + 1, F.lit(RUN)), "")))


def _levels(nodes: Column, height: Column) -> Column:
    """``nodes`` and the levels above them, lowest first."""
    steps = F.slice(F.array(*map(F.lit, range(LEVELS))), F.lit(1), height)
    start = F.array(nodes).cast("array<array<string>>")
    return F.aggregate(steps, start, lambda found, _: F.concat(found, F.array(_parents(F.element_at(found, -1)))).cast("array<array<string>>"))


def grow(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The store of all trees, and their tops (``tree``, ``size``, ``digest``).

    ``leaves`` has ``tree``, ``size``, ``rank``, ``digest`` and a struct ``row``.  The
    store is a table for each ``LEVELS`` levels, lowest first, with ``tree`` and
    ``rank`` of each record besides its ``digest``, the levels of ``children`` below it and,
    in the lowest table, the leaves' ``rows``.
    """
    largest = leaves.agg(F.max("size")).first()[0] or 1
    store, tops, nodes, width = [], [], leaves, 1
    while True:
        count = F.ceil(F.col("size") / width)
        height = sum(((count > RUN**level).cast("int") for level in range(LEVELS)), F.lit(0))
        pages = nodes.groupBy("tree", "size", F.expr(f"rank div {PAGE}").alias("rank")).agg(
            F.array_sort(F.collect_list(F.struct("rank", "digest", "row"))).alias("nodes")
        ).withColumn("levels", _levels(F.col("nodes.digest"), height))
        store.append(written(pages.select(
            "tree", "size", "rank", F.element_at(F.element_at("levels", -1), 1).alias("digest"),
            F.slice("levels", F.lit(1), F.size("levels") - 1).alias("children"), F.col("nodes.row").alias("rows"),
        ), "manifest"))
        width *= PAGE
        tops.append(store[-1].where(F.col("size") <= width).select("tree", "size", "digest"))
        if largest <= width:
            break
        nodes = store[-1].where(F.col("size") > width).select("tree", "size", "rank", "digest", F.lit(None).alias("row"))
    found = tops[0]
    for more in tops[1:]:
        found = found.unionByName(more)
    return store, found


def _passed(children: Column, place: Column) -> Column:
    """Per level, highest first, the nodes left and right of the way down to ``place``."""

    def beside(nodes: Column, step: Column) -> Column:
        at = F.floor(place / F.pow(F.lit(RUN), F.size(children) - 1 - step)).cast("int")
        digit = at % RUN
        left, right = F.slice(nodes, at - digit + 1, digit), F.slice(nodes, at + 2, RUN - 1 - digit)
        return F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))

    return F.transform(F.reverse(children), beside)


def descend(tops: DataFrame, store: list[DataFrame]) -> DataFrame:
    """``top``, ``row`` and ``path`` of every leaf.

    ``tops`` has ``tree``, ``size``, ``digest``, the ``path`` that leads to it, and
    ``top``, which is handed on.  All leaves below a record share the steps above
    it, so a table of the store is joined to one row for each of its records.
    """
    frontier = None
    start = sum(((F.col("size") > PAGE**stage).cast("int") for stage in range(1, len(store))), F.lit(0))
    for stage in reversed(range(len(store))):
        begun = tops.where(start == stage).select("tree", F.lit(0).cast("long").alias("rank"), "digest", "path", "top")
        frontier = begun if frontier is None else frontier.unionByName(begun)
        records = store[stage].groupBy("digest").agg(F.first("children").alias("children"))
        opened = frontier.join(records, "digest")
        if stage:
            below = F.transform(F.element_at("children", 1), lambda node, place: F.struct(
                (F.col("rank") * PAGE + place).alias("rank"), node.alias("digest"), F.concat("path", _passed(F.col("children"), place)).alias("path"),
            ))
            frontier = opened.select("tree", "top", F.inline(below))
    leaves = store[0].select(F.col("tree").alias("leaf_tree"), F.col("rank").alias("leaf_rank"), "rows")
    found = opened.join(leaves, opened["tree"].eqNullSafe(leaves["leaf_tree"]) & (opened["rank"] == leaves["leaf_rank"]))
    return found.select("top", F.inline(F.transform("rows", lambda row, place: F.struct(
        row.alias("row"), F.concat("path", _passed(F.col("children"), place)).alias("path"),
    ))))


def verify(documents: DataFrame, copies: dict[str, Column], fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Each document's proof, and whether a copy of it still leads to the root.

    ``copies`` gives the values of a copy where they may differ, by field.  Returns
    ``doc_id``, ``leaf``, ``subroot`` (of its source), ``root``, ``proof`` (the digest of all nodes
    beside the way up), ``folded_root`` (from the copy and these nodes) and ``verified``.

    Leaves are in order of ``doc_id``, sources in order of their UTF-8 bytes, nulls first.  Rows with the
    same ``doc_id`` are ordered by digest, and repeated rows are leaves each.  Null and
    empty values differ.  No documents give no rows.
    """
    copied = [copies.get(f, F.col(f)) for f in fields]
    leaves = written(documents.select(
        "doc_id", F.col("source").alias("tree"), leaf([F.col(f) for f in fields]).alias("digest"), leaf(copied).alias("copy"),
    ), "leaves")
    ranked = numbered(leaves, ["tree"], ["doc_id", "digest"], "ranked-leaves")
    store, subroots = grow(ranked.select("tree", "size", "rank", "digest", F.struct("doc_id", F.col("digest").alias("leaf"), "copy").alias("row")))

    sources = subroots.select(F.lit("sources").alias("tree"), F.col("tree").alias("source"), F.col("size").alias("documents"), "digest")
    ranked = numbered(sources, ["tree"], ["source"], "ranked-sources")
    above, root = grow(ranked.select("tree", "size", "rank", "digest", F.struct("source", "documents", "digest").alias("row")))
    no_path = F.array().cast("array<struct<left:string,right:string>>")
    paths = descend(root.withColumns({"path": no_path, "top": F.col("digest")}), above)
    paths = written(paths.select(
        F.col("row.source").alias("tree"), F.col("row.documents").alias("size"), F.col("row.digest").alias("digest"), "path",
        F.struct(F.col("row.digest").alias("subroot"), F.col("top").alias("root")).alias("top"),
    ), "source-paths")

    up = F.reverse("path")
    proof = digest(F.array_join(F.transform(up, lambda beside: F.concat(beside["left"], beside["right"])), ""))
    folded = F.aggregate(up, F.col("row.copy"), lambda node, beside: digest(F.concat(beside["left"], node, beside["right"])))
    return descend(paths, store).select(
        "row.doc_id", "row.leaf", "top.subroot", "top.root", proof.alias("proof"), folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
