"""Licence scans on made-up documents around real licence texts."""

from __future__ import annotations

import re

import pytest

from zonecast.llm import license_texts, licenses


@pytest.fixture(scope="module")
def scan(spark):
    templates = spark.createDataFrame(license_texts.TEMPLATES, "license string, text string")

    def run(texts):
        rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        return [(r.licenses, r.similarity) for r in licenses.scan_licenses(rows, templates).orderBy("doc_id").collect()]

    return run


def plain(text: str, similarity: float = 0.8) -> tuple[list[str], float | None]:
    """The same by trying every template at every place of the text."""

    def pairs(t):
        words = re.findall(r"[^\W_]+", t.lower())
        return [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]

    here, matches = pairs(text), []
    for name, template in license_texts.TEMPLATES:
        there = pairs(template)
        for start in range(1 - len(there), len(here)):
            a, b = set(here[max(start, 0) : start + len(there)]), set(there)
            dice = 2 * len(a & b) / (len(a) + len(b))
            if dice >= similarity:
                matches.append((-dice, -len(there), name, start, start + len(there)))
    kept = []
    for match in sorted(matches):
        if all(match[3] >= k[4] or match[4] <= k[3] for k in kept):
            kept.append(match)
    return sorted({k[2] for k in kept}), -min(matches)[0] if matches else None


FILLER = "The quick harbour master counted nine boats before noon and wrote the number down. "


def test_each_template_inside_a_paragraph(scan):
    found = scan([f"{FILLER * 3}It is distributed {text} {FILLER * 3}" for _, text in license_texts.TEMPLATES])
    assert found == [([name], 1.0) for name, _ in license_texts.TEMPLATES]


def test_agrees_with_trying_every_place(scan):
    edited = license_texts.MIT.replace("free of charge", "at no cost").replace("THE AUTHORS OR", "")
    texts = [
        f"Copyright 2020 Someone\n\n{edited}", FILLER * 20, f"{FILLER}Released under the MIT\nLicense. Licensed under CC BY-SA 4.0.",
        "This work is licensed under the GNU Lesser General Public License (version 3)", "under the MIT License", "license", "Under.", "é ½ _",
        license_texts.BSD_CONDITIONS + license_texts.BSD_ENDORSEMENT.replace("copyright holder", "University") + license_texts.BSD_DISCLAIMER,
        " ".join(license_texts.ISC.split()[:60]), license_texts.MIT * 2 + license_texts.ISC,
    ]
    found = scan(texts)
    for (names, similarity), (right, highest) in zip(found, map(plain, texts), strict=True):
        assert names == right
        # Stretches are lined up by a bigram, so the best one may be a few words off.
        assert similarity == highest or highest - 0.02 < similarity < highest
    assert [names for names, _ in found[:4]] == [["MIT"], [], ["CC-BY-SA-4.0", "MIT"], ["LGPL-3.0"]]


def test_missing_empty_and_very_long_texts(scan):
    long = (FILLER * 10 + "Released under the MIT License. ") * 2_000
    assert scan([None, "", " \n", long]) == [([], None)] * 3 + [(["MIT"], 1.0)]
