"""Intermediate tables kept in the cluster's shared folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from zonecast.storage import shared_dir

# A table of more rows is never sent whole to every machine for a join.
BROADCAST_ROWS = 100_000


def exact_ids(df: DataFrame) -> DataFrame:
    """``doc_id`` as text: pandas would round large numbers that stand beside a null."""
    return df.withColumn("doc_id", df["doc_id"].cast("string"))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back.

    Cuts the lineage, so a lost executor costs no more than the running stage,
    and gives later joins a table whose size is known.
    """
    path = f"{shared_dir(df.sparkSession)}/llm/{name}-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def joinable(table: DataFrame, rows: int | None = None) -> DataFrame:
    """``table`` for a join that has to shuffle both sides if it has many ``rows``, by default its own.

    Left alone, Spark goes by the size of the compressed files.  Unpacked in the driver's
    memory for a broadcast, the same rows can take ten times that or more.
    """
    rows = table.count() if rows is None else rows
    return table.hint("merge") if rows > BROADCAST_ROWS else table
