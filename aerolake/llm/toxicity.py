"""Toxic documents by a chain of linear classifiers.

A text is described by which telling words and word beginnings it holds.  The categories are
predicted one after the other: the model of each category also sees the probabilities of the
categories before it.  While training, those probabilities come from models that were fitted on
other documents, so later models learn how reliable the earlier ones are on unseen texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.logistic import fit_logistic, probability
from aerolake.llm.words import labelled_sample, letter_words
from aerolake.sinks.paths import shared_root

#: Labelled documents that the chain learns from: toxic ones and others.
TOXIC_DOCUMENTS = 1500
OTHER_DOCUMENTS = 3000
FOLDS = 3
#: A feature counts only if so many different toxic documents hold it.
LEAST_SUPPORT = 3
#: ... and if chance would place it in toxic documents so one-sidedly with a probability of at most
#: exp(-8).  Weaker ones are mostly chance, and a long clean text holds many of them.
LEAST_SURE = 8.0
#: Weak, as a single telling word can make a text toxic.
PENALTY = 0.03
#: A language is a category of its own if so many toxic documents are written in it.
LEAST_EXAMPLES = 20
_BEGINNINGS = (4, 5, 6, 7)
_BLOCK = 512


def beginnings(words: set[bytes]) -> set[bytes]:
    """The beginnings of longer words, marked by a star."""
    return {w[:n] + b"*" for w in words for n in _BEGINNINGS if len(w) > n}


@dataclass
class ToxicityChain:
    """``models[k]`` takes the features and the probabilities of the first k categories."""

    columns: dict[bytes, int]
    categories: list[str]
    models: list[np.ndarray]

    def __post_init__(self) -> None:
        self.heads = {f.rstrip(b"*")[: _BEGINNINGS[0]] for f in self.columns}

    @classmethod
    def fit(cls, columns: dict[bytes, int], x: np.ndarray, labels: np.ndarray, categories: list[str]) -> ToxicityChain:
        """``labels`` has one column for each category.  Equal documents of a fold become one row with a weight."""
        fold = (np.arange(len(x)) % FOLDS).astype(x.dtype)[:, None]
        rows, n = np.unique(np.hstack([x, labels, fold]), axis=0, return_counts=True)
        x, labels, fold, models = rows[:, : x.shape[1]].astype(float), rows[:, x.shape[1] : -1].astype(float), rows[:, -1], []
        for k in range(len(categories)):
            unseen = np.zeros(len(rows))
            for f in range(FOLDS):
                rest = fold != f
                unseen[~rest] = probability(x[~rest], fit_logistic(x[rest], labels[rest, k], n[rest], PENALTY))
            models.append(fit_logistic(x, labels[:, k], n, PENALTY))
            x = np.hstack([x, unseen[:, None]])
        return cls(columns, categories, models)

    def held(self, text: str | None) -> list[int]:
        """Columns of the telling features that the whole text holds."""
        near = {w for w in set(letter_words(text)) if w[: _BEGINNINGS[0]] in self.heads}
        return [self.columns[f] for f in near | beginnings(near) if f in self.columns]

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of each category (columns) for whole texts; null and empty ones hold no feature."""
        x = np.zeros((len(texts), len(self.columns)))
        for row, text in enumerate(texts):
            x[row, self.held(text)] = 1
        first = x.shape[1]
        for w in self.models:
            x = np.hstack([x, probability(x, w)[:, None]])
        return x[:, first:]


def train(docs: DataFrame, labels: DataFrame) -> ToxicityChain:
    """Fit on a bounded sample of ``labels`` (``doc_id``, ``toxic``).

    The categories are abuse in each language that enough labelled toxic documents are written
    in (``lang`` of ``docs``), then ``toxic`` for any abuse.  Near copies among the sampled
    documents count once.  Every telling feature of the sample counts, however many there are; the
    bounded sample bounds them.  Without toxic examples, or words that tell them apart, nothing is toxic.
    """
    shared_root(docs.sparkSession)
    known = labels.filter("toxic IS NOT NULL").select("doc_id", "toxic")
    sampled = labelled_sample(docs, known.filter("toxic = 1"), TOXIC_DOCUMENTS).unionByName(
        labelled_sample(docs, known.filter("toxic = 0"), OTHER_DOCUMENTS)
    )
    some = sampled.mapInPandas(_sign, "copies binary, toxic int, lang string, text string").dropDuplicates(["copies"]).checkpoint()
    size = {r["toxic"]: r["count"] for r in some.groupBy("toxic").count().collect()}
    toxic, other = size.get(1, 0), size.get(0, 0)

    telling = (
        some.mapInPandas(_list_features, "feature binary, toxic long, other long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .filter(F.col("toxic") >= LEAST_SUPPORT)
        .withColumn("sure", _sureness(toxic, other))
        .filter(F.col("sure") > LEAST_SURE)
        .orderBy(F.desc("sure"), "feature")
        .collect()
    )
    columns = {bytes(r.feature): k for k, r in enumerate(telling)}
    spoken = some.filter("toxic = 1 AND lang IS NOT NULL").groupBy("lang").count().filter(F.col("count") >= LEAST_EXAMPLES)
    languages = sorted(r.lang for r in spoken.collect())
    empty = ToxicityChain(columns, [], [])

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "lang": batch["lang"], "held": [empty.held(t) for t in batch["text"]]})

    rows = some.mapInPandas(describe, "toxic int, lang string, held array<int>").collect()
    x, y = np.zeros((len(rows), len(columns)), np.int8), np.zeros((len(rows), len(languages) + 1), np.int8)
    for k, r in enumerate(rows):
        x[k, list(r.held)] = 1
        y[k] = [r.toxic and r.lang == name for name in languages] + [r.toxic]
    categories = [f"toxic_{name}" for name in languages] + ["toxic"]
    return ToxicityChain.fit(columns, x, y, categories) if columns else ToxicityChain({}, ["toxic"], [np.array([-35.0])])


def _sureness(toxic: int, other: int) -> Column:
    """How surely a feature tells toxic documents from others: half the log-likelihood ratio of its
    counts ``toxic`` and ``other`` in so many documents; zero if others hold it as often.  It bounds
    the negative log of the probability by chance, also for a rare feature that no other document holds."""
    t, o, total = F.col("toxic"), F.col("other"), max(1, toxic + other)
    ratio = t * (F.log(t / (t + o)) - log(max(1, toxic) / total))
    ratio += F.when(o > 0, o * (F.log(o / (t + o)) - log(max(1, other) / total))).otherwise(0.0)
    return F.when(t * other > o * toxic, ratio).otherwise(0.0)


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The smallest word hashes of a text, which near copies share."""
    for b in batches:
        signs = [np.sort(np.fromiter(map(crc32, set(letter_words(t))), np.uint32))[:4].tobytes() for t in b["text"]]
        yield pd.DataFrame({"copies": signs, "toxic": b["toxic"], "lang": b["lang"], "text": b["text"]})


def _list_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many of the documents of a partition each feature is."""
    counts = Counter(), Counter()
    for b in batches:
        for text, toxic in zip(b["text"], b["toxic"]):
            found = set(letter_words(text))
            counts[int(toxic)].update(found | beginnings(found))
    names = list(counts[0] | counts[1])
    if names:
        yield pd.DataFrame({"feature": names, "toxic": [counts[1][f] for f in names], "other": [counts[0][f] for f in names]})


def toxicity(model: ToxicityChain, docs: DataFrame) -> Column:
    """A column with the probability of every category for the whole ``text`` of each row, in chain order."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for some in texts:
            parts = [some.iloc[i : i + _BLOCK].tolist() for i in range(0, len(some), _BLOCK)]
            yield pd.Series([row for part in parts for row in shared.value.score(part)], dtype=object)

    return F.pandas_udf(score, "array<double>")("text")
