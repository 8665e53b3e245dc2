"""Judges URLs by allow and block rules for hosts and paths.

With its labels reversed (``com.example.blog.``), a host sorts behind every host
it belongs to, so a rule covers one interval of keys.  URLs are range-partitioned
and sorted by that key, and one sweep over them keeps the rules whose interval is
open on a stack, nested rules on top.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rules that one sweep takes; longer lists are swept in blocks of this size.
BLOCK_RULES = 200_000

Rule = tuple[str, str, str]  # host, path that starts with a slash, verdict


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def host_key(host: str) -> str:
    """The labels of a host from the last to the first, each followed by a low character."""
    return "".join(label + "\x01" for label in reversed(host.split(".")))


def judge_urls(pages: DataFrame, rules: Iterable[Rule], default: str = "allow") -> DataFrame:
    """The rule and verdict for every page.

    ``pages`` has ``page_id`` and ``url``.  A rule fits its host and all of that
    host's subdomains if the URL's path starts with the rule's path.  The longest
    fitting rule decides (host and path together; of two as long, the one with
    the longer host; of repeated rules, the first); without one, ``default``.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (like ``example.com/news/``,
    else null) and ``verdict``, one row for every row of ``pages``.  A null URL
    and one without ``://`` have an empty host and path, which no rule fits.
    """
    host, path = url_parts(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    reversed_labels = F.transform(F.reverse(F.split("host", r"\.")), lambda label: F.concat(label, F.lit("\x01")))
    rows = rows.withColumn("key", F.array_join(reversed_labels, ""))
    # Ordering by page as well lets a busy host span several partitions.
    rows = rows.repartitionByRange("key", "page_id").sortWithinPartitions("key")
    rows = rows.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    rules = list(dict.fromkeys(rules))
    for start in range(0, len(rules), BLOCK_RULES):
        rows = _sweep(rows, rules[start : start + BLOCK_RULES])
    return rows.select("page_id", "host", "path", "rule", "verdict")


def _length(host: str, path: str) -> tuple[int, int]:
    return len(host) + len(path), len(host)


def _sweep(rows: DataFrame, rules: list[Rule]) -> DataFrame:
    """``rows``, sorted by key, with the rule replaced where one of ``rules`` is longer."""
    by_host: dict[str, list[tuple[str, str, str]]] = {}
    for host, path, verdict in rules:
        by_host.setdefault(host_key(host.lower()), []).append((host.lower(), path, verdict))
    # Code points sort like the UTF-8 bytes that Spark sorts by.
    intervals = sorted(by_host.items())

    def sweep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ahead, stack = 0, []  # the next interval, and the open ones
        for frame in frames:
            for_rows = []
            for key, path, rule, verdict in zip(frame["key"], frame["path"], frame["rule"], frame["verdict"], strict=True):
                while ahead < len(intervals) and intervals[ahead][0] <= key:
                    while stack and not intervals[ahead][0].startswith(stack[-1][0]):
                        stack.pop()
                    stack.append(intervals[ahead])
                    ahead += 1
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                best = _length(*_split_rule(rule)) if isinstance(rule, str) else (-1, -1)
                for _, entries in stack:
                    for host, start, its_verdict in entries:
                        if path.startswith(start) and _length(host, start) > best:
                            best, rule, verdict = _length(host, start), host + start, its_verdict
                for_rows.append((rule if isinstance(rule, str) else None, verdict))
            frame["rule"] = [r for r, _ in for_rows]
            frame["verdict"] = [v for _, v in for_rows]
            yield frame

    return rows.mapInPandas(sweep, rows.schema)


def _split_rule(rule: str) -> tuple[str, str]:
    host, slash, path = rule.partition("/")
    return host, slash + path
