"""Turns a folder of raw documents into packed training sequences.

Toxic documents go, one document of each near-duplicate group stays, passages
that an earlier document has are cut, documents with benchmark passages go, and
what is left is packed.  Each stage takes (spark, docs, data_dir) and returns the
documents it keeps, with the columns they came with; the last returns the pieces
of the sequences.  Repeated rows are one document from the second stage on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm import jobs
from zonecast.llm.decontamination import find_passages
from zonecast.llm.packing import pack
from zonecast.llm.simhash import near_duplicates
from zonecast.llm.substrings import cut_repeats
from zonecast.llm.tables import joinable, written
from zonecast.llm.toxicity import score


def _without(docs: DataFrame, rows: DataFrame, name: str, once: bool = False) -> DataFrame:
    """The documents that aren't among ``rows`` (``doc_id`` and ``text_hash``), and repeated ones only ``once`` if asked.

    Ids can be missing or repeated, so a document is told by its id and text.  Both are one
    key, so that the texts are shuffled once for the join and the repeated rows.
    """
    listed = written(rows.select(F.struct("doc_id", "text_hash").alias("key")).distinct(), name)
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).cast(listed.schema["key"].dataType)
    keyed = docs.select(key.alias("key"), F.struct("*").alias("document"))
    rest = keyed.join(joinable(listed), "key", "left_anti")
    return (rest.dropDuplicates(["key"]) if once else rest).select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the limit; the model learns from the labelled ones."""
    model = jobs.toxicity_model(spark, jobs.table(spark, data_dir, "documents"), data_dir)
    return _without(docs, score(docs, model).where(F.col("score") >= jobs.TOXIC_SCORE), "toxic-documents")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    rest = near_duplicates(docs, words=4, max_bits=4).where("NOT is_first")
    return _without(docs, rest, "near-duplicate-documents", once=True)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those with nothing else go."""
    found = cut_repeats(docs).where("n_removed = 0 OR kept <> ''")
    changed = {"text": F.col("kept"), "n_chars": F.length("kept")}

    def column(name: str):
        old = F.col("document")[name]
        return F.when(F.col("n_removed") > 0, changed[name].cast(docs.schema[name].dataType)).otherwise(old) if name in changed else old

    return found.select(*(column(c).alias(c) for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return _without(docs, find_passages(docs, jobs.table(spark, data_dir, "benchmark")).where("n_hit > 0"), "leaked-documents")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in training sequences."""
    return pack(docs, jobs.tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each stage's result is written first."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
