"""URL verdicts against trying every rule on every URL."""

from __future__ import annotations

import random
import re

import pytest

from zonecast.llm import html_text, url_rules, vectors


def plain(url: str | None, rules) -> tuple[str, str, str | None, str]:
    """Host, path, rule and verdict by trying all rules; the longest wins, then the longer host."""
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = host.lower()
    fitting = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    if not fitting:
        return host, path, None, "allow"
    best = max(fitting, key=lambda r: (len(r[0]) + len(r[1]), len(r[0])))
    return host, path, best[0] + best[1], best[2]


def test_verdicts_match_trying_every_rule(spark):
    draw = random.Random(11)
    hosts = ["net", "a.net", "b.a.net", "xa.net", "org", "a.org", "a-b.net", "B.A.NET"]
    paths = ["/", "/de/", "/de/x/", "/d", "/de"]
    rules = {(h, p): (h, p, draw.choice(["allow", "block"])) for h in hosts[:7] for p in paths if draw.random() < 0.6}
    urls = [f"{draw.choice(['http', 'ftp'])}://{h}{p}{end}" for h in hosts for p in ["", *paths] for end in ("", "?q=/de/", "#x", "y/z")]
    urls += [None, "", "a.net/de/", "://", "http://", "http://a.net"] + urls[:20]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages, rules.values()).collect()}
    assert found == {i: plain(url, rules.values()) for i, url in enumerate(urls)}


@pytest.mark.parametrize("run, schema", [
    (lambda rows: url_rules.judge_urls(rows, [("net", "/", "block")]), "page_id long, url string"),
    (html_text.extract_text, "page_id long, url string, html string"),
    (vectors.near_duplicates, "vec_id long, embedding array<float>, label int"),
])
def test_empty_tables(spark, run, schema):
    assert run(spark.createDataFrame([], schema)).collect() == []
