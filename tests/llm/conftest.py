from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def docs(spark):
    """Made-up documents from (doc_id, text) rows, with columns whose names operators use inside."""

    def make(rows):
        df = spark.createDataFrame(rows, "doc_id long, text string")
        return df.selectExpr("*", "'x' AS words", "1 AS rank", "'y' AS host", "2 AS length")

    return make
