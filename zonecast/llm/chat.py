"""Formats conversations as training texts, and reads them back.

A template (see ``templates``) says how turns are written.  Control strings inside
roles and texts get a backslash that the reader takes away again, so no text can pass for the end
of a turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.templates import compile_template

TEMPLATE = (
    "{% for turn in turns %}<turn>{{ turn.role | escape }}<text>"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}{% else %}{{ turn.text | escape }}{% endif %}"
    "</turn>\n{% endfor %}"
)

# The control strings of the template, after any number of backslashes.
CONTROL = re.compile(r"<(\\*)(turn|text|/turn)>")
ESCAPED = re.compile(r"<\\(\\*)(turn|text|/turn)>")
COLUMNS = ["known", "conv_id", "formatted", "learn"]

# Formatted characters that a task holds before it hands them on.
BATCH_CHARS = 1_000_000

TURN = re.compile(r"<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    return CONTROL.sub(r"<\\\1\2>", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1\2>", text)


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """``conv_id``, ``formatted`` and ``learn`` of every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  The template goes through ``turns``, each with
    ``role`` and ``text``, and may use the filter ``escape``.  ``learn`` lists the start and end, in characters,
    of what the template marks for generation.

    Turns are in order of ``turn``, nulls first, and equal ones in order of role and text; repeated
    rows are turns each.  A null role or text is empty.  Rows without ``conv_id`` are one conversation.
    A conversation is one training text, so it has to fit in a row.
    """
    compile_template(template, {"turns"}, {"escape": escape})  # a faulty template fails here, not on the cluster

    def formatted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        render = compile_template(template, {"turns"}, {"escape": escape})
        rows = (row for frame in frames for row in zip(frame["known"], frame["conv_id"], frame["role"], frame["text"], strict=True))
        done, chars = [], 0
        for (known, conv_id), found in groupby(rows, itemgetter(0, 1)):
            text, spans = render({"turns": [{"role": role, "text": text} for _, _, role, text in found]})
            done.append((known, conv_id, text, [{"start": start, "end": end} for start, end in spans]))
            chars += len(text)
            if chars > BATCH_CHARS:
                yield pd.DataFrame(done, columns=COLUMNS)
                done, chars = [], 0
        yield pd.DataFrame(done, columns=COLUMNS)

    kind = turns.schema["conv_id"].dataType
    rows = turns.select(
        F.col("conv_id").isNotNull().alias("known"), F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv_id"),
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    rows = rows.repartition("known", "conv_id").sortWithinPartitions("known", "conv_id", "turn", "role", "text")
    found = rows.mapInPandas(formatted, "known boolean, conv_id string, formatted string, learn array<struct<start:long,end:long>>")
    return found.select(F.when(F.col("known"), F.col("conv_id")).cast(kind).alias("conv_id"), "formatted", "learn")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """``conv_id``, ``turns`` (``role`` and ``text``) and ``learned``, the text to learn from,
    read from the result of ``format_conversations`` with its own template."""

    @F.pandas_udf("turns array<struct<role:string,text:string>>, learned string")
    def read(texts: pd.Series, learn: pd.Series) -> pd.DataFrame:
        turns = [[{"role": unescape(role), "text": unescape(text)} for role, text in TURN.findall(t)] for t in texts]
        learned = ["".join(unescape(t[span["start"] : span["end"]]) for span in spans) for t, spans in zip(texts, learn, strict=True)]
        return pd.DataFrame({"turns": turns, "learned": learned})

    return formatted.withColumn("found", read("formatted", "learn")).select("conv_id", "formatted", "found.turns", "found.learned")
