"""Proofs of documents against a plain Merkle tree."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from zonecast.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def beside(levels: list[list[str]], at: int) -> list[tuple[list[str], list[str]]]:
    found = []
    for nodes in levels[:-1]:
        start = at - at % 3
        found.append((nodes[start:at], nodes[at + 1 : start + 3]))
        at //= 3
    return found


def plain(rows: list[tuple], copied: dict) -> list[tuple]:
    """What ``verify`` returns, with ``copied`` giving the text of a copy by doc_id."""
    by_source: dict = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: sorted(((r[0] is not None, r[0] or 0), leaf(r), r) for r in by_source[s]) for s in names}
    trees = {s: tree([found[1] for found in leaves[s]]) for s in names}
    top = tree([trees[s][-1][0] for s in names])
    result = []
    for place, s in enumerate(names):
        for at, (_, digest, row) in enumerate(leaves[s]):
            path = beside(trees[s], at) + beside(top, place)
            node = leaf((*row[:4], copied.get(row[0], row[4])))
            for left, right in path:
                node = sha(*left, node, *right)
            root = top[-1][0]
            result.append((row[0], digest, trees[s][-1][0], root, sha(*(n for pair in path for n in (*pair[0], *pair[1]))), node, node == root))
    return result


def in_some_order(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=str)


@pytest.fixture()
def rows() -> list[tuple]:
    """One source with most rows, which needs records on several heights, and odd ones."""
    many = [(i * 7, "big", "en", i, f"text {i}\n") for i in range(700)]
    few = [(i, f"s{i % 40}", None, None, "é\n" * i) for i in range(5000, 5100)]
    odd = [(9, None, None, None, None), (10, "", "", 0, ""), (11, "alone", "de", 1, "x" * 100_000), (None, "s1", None, 1, "a"), (3, "s2", "en", 1, "b"), (3, "s2", "en", 1, "b")]
    return many + few + odd


def test_proofs_equal_those_of_a_plain_tree(spark, rows):
    copied = {0: "text 0", 693 * 7: "other", 11: "x", 9: ""}
    changed = F.create_map(*(F.lit(v) for pair in copied.items() for v in pair))
    documents = spark.createDataFrame(rows, SCHEMA).withColumn("copy", F.coalesce(F.try_element_at(changed, F.col("doc_id").cast("int")), "text"))
    documents = documents.selectExpr("*", "1 AS rank", "2 AS tree", "'x' AS digest")
    found = manifest.verify(documents, {"text": F.col("copy")})
    found = [tuple(r) for r in found.collect()]
    assert in_some_order(found) == in_some_order(plain(rows, copied))
    assert {r[0] for r in found if not r[-1]} == set(copied)


@pytest.mark.parametrize("count", [0, 1, 3, 81, 82])
def test_trees_of_every_height(spark, count):
    rows = [(i, "one", "en", i, str(i)) for i in range(count)]
    found = [tuple(r) for r in manifest.verify(spark.createDataFrame(rows, SCHEMA), {}).collect()]
    assert in_some_order(found) == in_some_order(plain(rows, {}) if rows else [])
