"""The operators applied to a folder of text tables.

Each job takes (spark, data_dir) and returns a DataFrame with a row for every row
of its table, or every piece.  ``data_dir`` holds ``documents``, ``benchmark``,
``labels``, ``pages`` and ``embeddings`` as Parquet; tokenizer files are looked up
in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm import decontamination, html_text, license_texts, licenses, packing, simhash, substrings, token_counts, toxicity, url_rules, vectors

TOKENIZER = "byte_bpe_50k.json"

# Texts of more tokens than this don't fit a short training sequence.
TOKEN_LIMIT = 512

# Scores from here on count as toxic.
TOXIC_SCORE = 0.7

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of ten or more words of a benchmark item."""
    found = decontamination.find_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return html_text.extract_text(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the URL rules allow."""
    return url_rules.judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states."""
    templates = spark.createDataFrame(license_texts.TEMPLATES, "license string, text string")
    return licenses.scan_licenses(table(spark, data_dir, "documents"), templates)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in runs of fifty that an earlier document has."""
    cleaned = substrings.remove_repeats(table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return simhash.near_duplicates(table(spark, data_dir, "documents")).select("doc_id", "fingerprint", "component_id")


def held_out(doc_id: Column) -> Column:
    """A third of all documents, which no model learns from; documents without id aren't among them."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_model(spark: SparkSession, documents: DataFrame, data_dir: str) -> toxicity.Model:
    labels = table(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out(F.col("doc_id")))
    return toxicity.train(toxicity.labelled_texts(documents, labels))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of each document, by a model of the labelled ones."""
    documents = table(spark, data_dir, "documents")
    scored = toxicity.score(documents, toxicity_model(spark, documents, data_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings that are almost equal and have one label."""
    return vectors.near_duplicates(table(spark, data_dir, "embeddings"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each document has, and whether it fits a short sequence."""
    counted = token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer_path())
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' tokens in as few training sequences as the search finds."""
    return packing.pack(table(spark, data_dir, "documents"), tokenizer_path())
