"""Scores texts for toxicity by character n-grams.

A linear classifier over the n-grams of a text's distinct words.  Each n-gram is
scaled by its naive Bayes log-count ratio: how much more common it is in toxic
texts.  Both ratios and weights are learned from bounded samples of the labelled texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.tables import exact_ids, written

# N-gram lengths, with a mark before and after each word, and hashed features.
LENGTHS = (3, 4, 5, 6)
FEATURES = 1 << 18

# N-grams whose ratio is smaller than this tell the classes apart too little to be kept.
LEAST_RATIO = 1.0

# Clean texts, with toxic ones in proportion, that every n-gram is taken to occur in besides.
PRIOR_TEXTS = 10

# Labelled texts that ratios are counted on, and weights fitted on, at most.
LABELLED_ROWS = 40_000
SAMPLE_ROWS = 8_000

# Words remembered by a worker, and words and texts whose n-grams are held at a
# time; they bound the memory of a task only.
CACHE_WORDS = 200_000
BATCH_WORDS = 50_000
BATCH_TEXTS = 100


# Multiplier of the n-gram hash.
BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> set[str]:
    """The distinct words of a text, in lower case."""
    return set((text or "").lower().split())


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of the words: the number of the word, and the hashed feature."""
    codes = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])
    owners, features, hashes = [], [], np.zeros(len(codes) + 1, np.uint64)
    for n in range(1, max(LENGTHS) + 1):
        hashes = (hashes[:-1] + codes[n - 1 :] + np.uint64(1)) * BASE
        if n in LENGTHS:
            within = owner[: len(hashes)] == owner[n - 1 :]
            owners.append(owner[: len(hashes)][within])
            mixed = hashes[within]
            features.append(((mixed ^ (mixed >> np.uint64(29))) * BASE >> np.uint64(64 - FEATURES.bit_length() + 1)).astype(np.int32))
    return np.concatenate(owners), np.concatenate(features)


@dataclass
class Model:
    weights: np.ndarray  # by feature, ratio included; zero for features left out
    bias: float

    def scores(self, texts: pd.Series, known: dict[str, float]) -> np.ndarray:
        """``known`` keeps the sums of words met before."""
        found = [words_of(t) for t in texts]
        new = list(set().union(*found).difference(known))
        if new:
            owner, features = word_features(new)
            known.update(zip(new, np.bincount(owner, self.weights[features], len(new)).tolist(), strict=True))
        sums = np.array([sum(map(known.__getitem__, words)) for words in found]) + self.bias
        return 1 / (1 + np.exp(-np.clip(sums, -500, 500)))


def labelled_texts(documents: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """``text`` and ``toxic`` of the documents that have a label, of ``rows`` labels at most.

    Labels are chosen by a hash of ``doc_id``.  They are few, so they go to the documents and no text
    is shuffled.  A document with several labels counts as toxic if one says so; repeated documents count each.
    """
    one = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = one.orderBy(F.xxhash64(F.col("doc_id").cast("string")), "doc_id").limit(rows)
    return written(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled-texts")


def train(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """A model of ``toxic`` (0 or 1) by ``text``; rows with another label are left out.

    Ratios count every row.  Weights are fitted on ``sample_rows`` rows at most,
    chosen by a hash of the text.  Without rows of both labels every score is 0.5.
    """
    rows = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("toxic IN (0, 1)")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, texts = np.zeros((2, FEATURES), np.int64), np.zeros(2, np.int64)
        for frame in frames:
            for toxic, group in frame.groupby("toxic")["text"]:
                words = Counter()
                for text in group:
                    words.update(words_of(text))
                names, times = [*words], np.array([*words.values()], float)
                for i in range(0, len(names), BATCH_WORDS):
                    owner, features = word_features(names[i : i + BATCH_WORDS])
                    seen[toxic] += np.bincount(features, times[i + owner], FEATURES).astype(np.int64)
                texts[toxic] += len(group)
        at = np.flatnonzero(seen.any(0))
        yield pd.DataFrame({"feature": np.r_[at, -1], "clean": np.r_[seen[0, at], texts[0]], "toxic": np.r_[seen[1, at], texts[1]]})

    sums = rows.mapInPandas(count, "feature int, clean long, toxic long").groupBy("feature")
    sums = sums.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas().set_index("feature")  # FEATURES rows at most
    clean, toxic = sums.loc[-1] if len(sums) else (0, 0)
    if not clean or not toxic:
        return Model(np.zeros(FEATURES), 0.0)
    ratios = np.zeros(FEATURES)
    sums = sums.drop(index=-1)
    odds = toxic / clean
    # Smoothed by texts of the usual mix, so that a rare n-gram tells little.
    ratios[sums.index] = np.log((sums["toxic"] + PRIOR_TEXTS * odds) / (sums["clean"] + PRIOR_TEXTS) / odds)
    kept = np.abs(ratios) >= LEAST_RATIO

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in (f.iloc[i : i + BATCH_TEXTS] for f in frames for i in range(0, len(f), BATCH_TEXTS)):
            found = [sorted(words_of(t)) for t in frame["text"]]
            owner, features = word_features([w for words in found for w in words])
            text = np.repeat(np.arange(len(found)), [len(words) for words in found])[owner]
            text, features = text[kept[features]], features[kept[features]]
            order = np.argsort(text, kind="stable")
            parts = np.split(features[order], np.searchsorted(text[order], np.arange(1, len(found))))
            yield pd.DataFrame({"toxic": frame["toxic"].to_numpy(), "features": parts})

    share = min(1.0, 0.95 * sample_rows / (clean + toxic))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20))).limit(sample_rows)
    sample = chosen.mapInPandas(extract, "toxic int, features array<int>").toPandas()
    weights, bias = _fit(sample["features"].tolist(), sample["toxic"].to_numpy(float), ratios)
    return Model(weights * ratios, bias)


def _fit(features: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, penalty: float = 1e-4, turns: int = 150) -> tuple[np.ndarray, float]:
    """Logistic regression by full-batch gradient steps, both classes weighing the same."""
    flat = np.concatenate([np.asarray(f, np.int32) for f in features] or [np.empty(0, np.int32)])
    used, at = np.unique(flat, return_inverse=True)
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    scale = ratios[used]
    share = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max(len(labels) - labels.sum(), 1))
    weights, bias = np.zeros(len(used)), 0.0
    mean, square = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for turn in range(1, turns + 1):
        sums = np.bincount(row, (weights * scale)[at], len(features)) + bias
        error = share * (1 / (1 + np.exp(-np.clip(sums, -500, 500))) - labels)
        slope = np.r_[np.bincount(at, error[row], len(used)) * scale + penalty * weights, error.sum()]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        step = 0.03 * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.999**turn)) + 1e-8)
        weights, bias = weights - step[:-1], bias - step[-1]
    result = np.zeros(FEATURES)
    result[used] = weights
    return result, float(bias)


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``text_hash`` (Spark's xxhash64 of the text) and ``score`` (0 to 1,
    higher: likelier toxic) of every row.

    A null text counts as empty and gets the score of a text without features.
    """

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, float] = {}
        for frame in frames:
            if len(known) > CACHE_WORDS:
                known.clear()
            frame["score"] = np.concatenate([model.scores(frame["text"][i : i + BATCH_TEXTS], known) for i in range(0, len(frame), BATCH_TEXTS)] or [[]])
            yield frame[["doc_id", "text_hash", "score"]]

    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    found = exact_ids(rows).mapInPandas(scored, "doc_id string, text_hash long, score double")
    return found.withColumn("doc_id", found["doc_id"].cast(rows.schema["doc_id"].dataType))
