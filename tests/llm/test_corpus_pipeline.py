"""Stages of the corpus pipeline on documents whose ids are missing or repeated."""

from __future__ import annotations

import random

import corpus_pipeline

DRAW = random.Random(8)
LARGE = 2**60 + 1  # not exact as a float


def prose(n: int) -> str:
    return " ".join("".join(DRAW.choices("abcdefg", k=DRAW.randint(2, 6))) for _ in range(n))


def texts(df) -> list[tuple]:
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_only_the_toxic_text_of_an_id_goes(docs, spark, tmp_path):
    # Made-up insults: words with one of two stems.
    known = [(i, prose(40) + (f" zzog{prose(1)} qurk{prose(1)}" if i % 4 == 0 else "")) for i in range(400)]
    docs(known).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in known], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    clean, toxic = [prose(40) for _ in range(3)], known[0][1]
    rows = [(None, clean[0]), (None, toxic), (LARGE, clean[1]), (LARGE, toxic), (LARGE + 1, clean[2])]
    left = corpus_pipeline.drop_toxic(spark, docs(rows).coalesce(1), str(tmp_path))
    assert texts(left) == sorted([(None, clean[0]), (LARGE, clean[1]), (LARGE + 1, clean[2])], key=str)


def test_one_document_of_each_near_duplicate_group_stays(docs, spark):
    words = prose(400).split()
    near = [" ".join([*words[:k], "changed", *words[k + 1 :]]) for k in (0, 399)]
    other, unnamed = prose(200), prose(300)
    rows = [(None, near[0]), (LARGE, near[1]), (None, other), (LARGE, unnamed), (None, unnamed + " "), (None, unnamed), (None, other + "\n"), (None, other)]
    left = texts(corpus_pipeline.drop_near_duplicates(spark, docs(rows).coalesce(1), ""))
    assert [(i, t.strip()) for i, t in left] == sorted([(LARGE, near[1]), (None, other), (LARGE, unnamed)], key=str)


def test_only_the_leaked_text_of_an_id_goes(docs, spark, tmp_path):
    item = prose(20)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [prose(30), prose(30)]
    rows = [(None, clean[0]), (None, f"{prose(5)} {item}"), (LARGE, clean[1]), (LARGE, item)]
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs(rows).coalesce(1), str(tmp_path))
    assert texts(left) == sorted([(None, clean[0]), (LARGE, clean[1])], key=str)


def test_repeated_passages_are_cut_beside_missing_ids(docs, spark):
    passage, own = prose(60), [prose(30) for _ in range(3)]
    rows = [(1, passage), (LARGE, f"{own[0]} {passage}"), (None, f"{own[1]} {passage}"), (None, own[2])]
    left = corpus_pipeline.cut_repeated_passages(spark, docs(rows).coalesce(1), "")
    assert texts(left) == sorted([(1, passage), (LARGE, own[0]), (None, own[1]), (None, own[2])], key=str)


def test_texts_are_shuffled_once_to_drop_near_duplicates(docs, spark):
    rows = docs([(i, prose(20)) for i in range(5)])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = corpus_pipeline.drop_near_duplicates(spark, rows, "")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 2  # the documents and the listed ones
