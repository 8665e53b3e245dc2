"""Each text operator against a plain version on made-up rows, odd rows included."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from zonecast.llm import decontamination, html_text, license_texts, licenses, packing, simhash, substrings, token_counts, toxicity, url_rules, vectors
from zonecast.llm.graph import components

DRAW = random.Random(5)


def prose(n: int) -> str:
    return " ".join("".join(DRAW.choices("abcdefg", k=DRAW.randint(2, 6))) for _ in range(n))


PASSAGE = prose(60)
TEXTS = [
    (1, f"{prose(20)} {PASSAGE} {prose(30)}"), (2, f"{prose(7)}\n{PASSAGE}  {prose(9)}"), (3, PASSAGE), (4, PASSAGE), (5, None), (6, ""),
    (7, " \n "), (8, prose(300)), (9, "Word. " * 200), (10, "Word. " * 300), (11, "x" * 5000), (12, "É È <|endoftext|> 日本 ½"), (12, "É È <|endoftext|> 日本 ½"),
]


def groups_of(ids, linked):
    """Smallest reachable id of each, by repeated passes over all pairs."""
    label = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(20, 60)]
    star = [(100, i) for i in range(101, 130)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (5, 3), (3, 5), (None, 2)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**{i: 20 for i in range(20, 61)}, **{i: 100 for i in range(100, 130)}, 3: 3, 5: 3}


def test_passages_of_a_benchmark(docs, spark):
    items = [(1, " ".join(PASSAGE.split()[5:30])), (2, "WORD, word"), (3, None), (4, ""), (5, " ".join(PASSAGE.split()[5:30]))]
    found = decontamination.find_passages(docs(TEXTS), spark.createDataFrame(items, "item_id long, text string")).collect()
    by_id = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found}
    assert len(found) == len(TEXTS)
    assert by_id[1] == (110, 25, ["1", "5"]) and by_id[3] == (60, 25, ["1", "5"])
    assert by_id[9] == (200, 200, ["2"]) and by_id[5] == by_id[7] == (0, 0, []) and by_id[8][1] == 0
    empty = spark.createDataFrame([], "item_id long, text string")
    assert {r.n_hit for r in decontamination.find_passages(docs(TEXTS), empty).collect()} == {0}


def test_repeated_passages_match_a_plain_version(docs):
    first = {}
    for i, text in TEXTS:
        words = (text or "").split()
        for k in range(len(words) - 49):
            run = tuple(words[k : k + 50])
            first[run] = min(first.get(run, i), i)
    found = {r.doc_id: r for r in substrings.remove_repeats(docs(TEXTS)).collect()}
    for i, text in TEXTS:
        words = (text or "").split()
        gone = {k + j for k in range(len(words) - 49) if first[tuple(words[k : k + 50])] < i for j in range(50)}
        assert (found[i].n_words, found[i].n_removed) == (len(words), len(gone))
        assert found[i].kept == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_difference_covers():
    for period, places in substrings.COVERS.items():
        assert {(a - b) % period for a in places for b in places} == set(range(period))


def test_fingerprint_and_groups_match_a_plain_version(docs):
    def plain(text):
        words = (text or "").encode().lower().split() if (text or "").isascii() else [w.encode() for w in text.replace("É", "É").split()]
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    base = prose(400).split()
    near = [(20 + i, " ".join([*base[: 40 * i], "changed", *base[40 * i + 1 :]])) for i in range(8)]
    rows = [r for r in TEXTS if r[0] != 12] + near
    prints = {i: plain(t) for i, t in rows}
    label = groups_of(prints, [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4])
    found = simhash.near_duplicates(docs(rows)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{prints[i]:016x}", label[i]) for i in prints}


def test_token_counts_and_packing_match_the_tokenizer(docs, tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    odd = [(50 + i, t) for i, t in enumerate(["a\x1cb  c\t \n\n d", "aaaa" * 300, "it's 'll ½²", "　x \xa0 y", "end  ", "\n\nx"])]
    rows = TEXTS + odd
    ids = {i: plain.encode(t or "", add_special_tokens=False).ids for i, t in rows}
    counted = token_counts.count_tokens(docs(rows), tokenizer).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_bytes) for r in counted) == Counter((i, len(ids[i]), len((t or "").encode())) for i, t in rows)

    pieces = packing.pack(docs(rows), tokenizer, size=256).collect()
    for r in pieces:
        part = np.array([*ids[r.doc_id], 2][r.start : r.start + r.length], "<u4")
        assert len(part) == r.length <= 256 and zlib.crc32(part.tobytes()) == r.ids_crc32
    assert sum(r.length for r in pieces) == sum(len(ids[i]) + 1 for i, _ in rows)
    sequences = defaultdict(list)
    for r in pieces:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        upto = 0
        for offset, length in sorted(places):
            assert offset == upto
            upto += length
        assert upto <= 256


def test_plans_are_optimal_on_small_tables():
    def fewest(items, size):
        best = len(items)

        def go(i, rooms):
            nonlocal best
            if len(rooms) >= best:
                return
            if i == len(items):
                best = len(rooms)
                return
            for room in set(rooms):
                if room >= items[i]:
                    rest = list(rooms)
                    rest.remove(room)
                    go(i + 1, [*rest, room - items[i]])
            go(i + 1, [*rooms, size - items[i]])

        go(0, [])
        return best

    for _ in range(150):
        items = sorted((DRAW.randint(1, 20) for _ in range(DRAW.randint(1, 9))), reverse=True)
        plan = packing.plan_sequences(Counter(items), 20)
        assert Counter(x for lengths, n in plan for x in lengths * n) == Counter(items)
        assert all(sum(lengths) <= 20 for lengths, _ in plan) and sum(n for _, n in plan) == fewest(items, 20)


def test_url_rules_nest_and_the_longest_wins(spark):
    urls = {
        1: ("https://A.example.NET/en/1?x=/de/", "example.net/en/", "allow"), 2: ("http://b.net", None, "allow"), 3: ("http://b.net/x#y", "net/", "block"),
        4: (None, None, "allow"), 5: ("no scheme", None, "allow"), 6: ("http://notexample.com/de/", None, "allow"), 7: ("ftp://x.example.com/de/a", "example.com/de/", "block"),
    }
    pages = spark.createDataFrame([(i, u) for i, (u, _, _) in urls.items()], "page_id long, url string").selectExpr("*", "1 AS key")
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block")]
    found = url_rules.judge_urls(pages, rules).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in found} == {i: x[1:] for i, x in urls.items()}
    assert {r.page_id: r.host for r in found}[1] == "a.example.net"


def test_license_notices(docs, spark):
    templates = spark.createDataFrame(license_texts.TEMPLATES, "license string, text string")
    rows = [(1, f"{prose(80)}\nReleased under the MIT license\n{prose(9)}"), (2, "licensed under  CC BY-NC 4.0"), (3, prose(50)), (4, None), (5, "")]
    found = {r.doc_id: r.licenses for r in licenses.scan_licenses(docs(rows), templates).collect()}
    assert found == {1: ["MIT"], 2: ["CC-BY-NC-4.0"], 3: [], 4: [], 5: []}


def test_article_text_without_the_rest(spark):
    def page(i):  # made-up pages of one template
        note = '<div class="cookie-notice">We use cookies</div>' if i % 2 else ""
        body = "".join(f"<p>Part {i}.{k} &amp;\n <b>more</b>" for k in range(i))
        return (
            f"<html><head><title>T</title><script>var a='<p>';</script></head><body><nav><ul><li>Home<li>News</ul></nav>{note}"
            f"<article><h1>Title {i}</h1>{body}<div class='comments'><p>First!</p></div></article><aside>Ad</aside><footer>&copy;</footer>"
        )

    rows = [(i, "http://a.example/x", page(i)) for i in range(1, 6)] + [(8, None, None), (9, "http://b.example/", "")]
    found = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(1, 6):
        assert found[i] == "\n\n".join([f"Title {i}", *(f"Part {i}.{k} & more" for k in range(i))])
    assert found[8] == found[9] == ""


def test_article_text_on_a_host_with_two_templates(spark):
    # Made-up pages.
    new = "<body><div>Site</div><article><p>New text</p></article></body>"
    old = '<body><ul class="menu"><li>Home</ul><div><p>Old text</p></div></body>'
    rows = [(2**60 + 1, "http://a.example/1", new), (2**60 + 2, "http://a.example/2", old), (None, None, None)]
    found = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert found == {2**60 + 1: "New text", 2**60 + 2: "Old text", None: ""}


def test_headlines_and_anchored_headings_are_article_text():
    html = (
        '<div class="site-header">Site</div><article><header class="entry-header"><h1>Headline</h1></header>'
        '<h2 id="related-work">Related work</h2><p id="search">Search trees</p><div id="comments"><p>First!</p></div><div class="related">More</div></article>'
    )
    assert html_text.main_text(html_text.read_slots(html)) == "Headline\n\nRelated work\n\nSearch trees"


def test_linked_vectors_match_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 16))
    points = [(i, (centres[i % 12] + 0.08 * draw.normal(size=16)).tolist(), i % 2) for i in range(150)]
    points += [(200, points[0][1], 0), (201, None, 0), (202, [0.0] * 16, 0), (203, [float("nan")] * 16, 0), (204, points[0][1], None)]
    found = {r.vec_id: r for r in vectors.near_duplicates(spark.createDataFrame(points, "vec_id long, embedding array<double>, label int")).collect()}
    good = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in points if i < 201}
    linked = [(a, b) for a in good for b in good if a < b and good[a][1] == good[b][1] and good[a][0] @ good[b][0] >= 0.93]
    degree = Counter(i for pair in linked for i in pair)
    assert len(found) == len(points) and all(found[i].n_links <= degree[i] for i in found)
    assert sum(r.n_links for r in found.values()) >= 0.9 * sum(degree.values())
    assert all(found[i].n_links == 0 and found[i].kept for i in (201, 202, 203, 204))


def test_toxicity_on_held_out_texts(docs, spark):
    # Made-up insults: words with one of two stems.
    rows = [(i, prose(40) + (f" zzog{prose(1)} qurk{prose(1)}" if i % 4 == 0 else "")) for i in range(600)]
    labelled = docs(rows).withColumn("toxic", (F.col("doc_id") % 4 == 0).cast("int"))
    model = toxicity.train(labelled.where("doc_id < 400"))
    scores = {r.doc_id: r.score for r in toxicity.score(docs(rows[400:] + [(1000, None), (1001, "")]), model).collect()}
    assert np.mean([(scores[i] >= 0.7) == (i % 4 == 0) for i in range(400, 600)]) > 0.95
    assert scores[1000] == scores[1001] < 0.7
    assert (toxicity.train(labelled.where("false")).weights == 0).all()


@pytest.mark.parametrize("name", ["find", "repeats", "simhash", "counts", "pack", "licenses"])
def test_empty_tables_give_empty_results(docs, spark, tokenizer, name):
    none = docs([])
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    templates = spark.createDataFrame(license_texts.TEMPLATES, "license string, text string")
    run = {
        "find": lambda: decontamination.find_passages(none, items), "repeats": lambda: substrings.remove_repeats(none),
        "simhash": lambda: simhash.near_duplicates(none), "counts": lambda: token_counts.count_tokens(none, tokenizer),
        "pack": lambda: packing.pack(none, tokenizer), "licenses": lambda: licenses.scan_licenses(none, templates),
    }
    assert run[name]().collect() == []


def test_long_white_space_has_the_tokenizers_ids(tokenizer):
    text = "a" + " \n" * 600_000 + "b"
    assert packing.encoder(tokenizer).ids(text).tolist() == Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids


def test_large_ids_stay_exact_beside_a_missing_one(docs, tokenizer):
    rows = docs([(2**60 + 1, "a b"), (None, "c")]).coalesce(1)
    for found in (token_counts.count_tokens(rows, tokenizer), packing.pack(rows, tokenizer)):
        assert {r.doc_id for r in found.collect()} == {2**60 + 1, None}


def test_labelled_texts_are_chosen_up_to_a_bound(docs, spark):
    documents = docs([(i, str(i)) for i in range(100)] + [(5, "5"), (None, "x")])
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 200, 2)] + [(4, 1), (None, 1)], "doc_id long, toxic int")
    assert sorted(map(tuple, toxicity.labelled_texts(documents, labels).collect())) == sorted((str(i), int(i == 4)) for i in range(0, 100, 2))
    few = toxicity.labelled_texts(documents, labels, rows=10)
    assert few.count() <= 10 and sorted(few.collect()) == sorted(toxicity.labelled_texts(documents, labels, rows=10).collect())


@pytest.mark.parametrize("broadcast_items", [0, 500_000])
def test_benchmark_words_match_a_plain_version(docs, spark, monkeypatch, broadcast_items):
    monkeypatch.setattr(decontamination, "BROADCAST_ITEMS", broadcast_items)
    words = [DRAW.choice("ab") + DRAW.choice("cde") for _ in range(3000)]
    items = [(1, " ".join(words[:40])), (2, " ".join(words[30:75])), (3, " ".join(words[100:107])), (4, "zz"), (5, None), (6, "..."), (7, " ".join(words[200:210])), (8, words[300] * 2 + " b")]
    cuts = [(0, 12), (5, 60), (33, 43), (95, 120), (150, 3000), (0, 3000), (201, 209)]
    rows = [(i, "Xy " + " ".join(words[a:b]) + " ZZ") for i, (a, b) in enumerate(cuts)] + [(90, None), (91, ""), (92, "zz"), (93, " ".join(words[:9]))]
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.find_passages(docs(rows), spark.createDataFrame(items, "item_id long, text string")).collect()}
    split = {i: [w for w in (t or "").replace(".", " ").lower().split()] for i, t in items}
    for doc_id, text in rows:
        own, hit, names = (text or "").lower().split(), set(), set()
        for item, known in split.items():
            size = min(10, len(known))
            runs = {tuple(known[k : k + size]) for k in range(len(known) - size + 1)} if known else set()
            for at in range(len(own) - size + 1):
                if tuple(own[at : at + size]) in runs:
                    hit.update(range(at, at + size))
                    names.add(str(item))
        assert found[doc_id] == (len(own), len(hit), sorted(names))
