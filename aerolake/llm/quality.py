"""Text quality by a vote of the nearest labelled documents.

A text becomes counts of its words, of its word shapes (letters, digits and marks with runs
folded, so ``WORD!!`` is ``A!``) and of words that repeat one shortly before them, all hashed into
a fixed number of terms.  A truncated singular value decomposition over the labelled documents
turns the weighted counts into short latent vectors.  Every document is compared with all
labelled vectors, in blocks, and the nearest ones vote with their cosine as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.words import labelled_sample

#: Labelled documents that can vote; the broadcast holds one latent vector for each.
LABELLED_DOCUMENTS = 4000
NEIGHBOURS = 15
DIMENSIONS = 48
_WORDS, _SHAPES = 768, 255
_TERMS = _WORDS + _SHAPES + 1
_BLOCK = 512
#: Letters become a or A, digits 0; white space and marks stay.  Bytes of other letters count as a.
_SHAPE = bytes(
    97 if b >= 128 or 97 <= b <= 122 else 65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else b for b in range(256)
)


def term_counts(text: bytes | None) -> np.ndarray:
    """Hashed counts of the whole text; zeros for a null or empty one."""
    found = (text or b"").split()
    if not found:
        return np.zeros(_TERMS, np.float32)
    shape = np.frombuffer(text.translate(_SHAPE), np.uint8)
    folded = shape[np.concatenate(([True], shape[1:] != shape[:-1]))].tobytes().split()
    words = np.fromiter(map(crc32, found), np.int64, len(found)) % _WORDS
    shapes = np.fromiter(map(crc32, folded), np.int64, len(folded)) % _SHAPES + _WORDS
    counts = np.bincount(words, minlength=_TERMS) + np.bincount(shapes, minlength=_TERMS)
    counts[-1] = max(sum(map(eq, found, found[lag:])) for lag in (1, 2, 3))
    return counts.astype(np.float32)


@dataclass
class NeighbourVote:
    """Latent vectors of labelled documents and the projection that other texts take to them."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray) -> NeighbourVote:
        weights = np.log((len(counts) + 1) / ((counts > 0).sum(axis=0) + 1)).astype(np.float32) + 1
        model = cls(weights, np.eye(_TERMS, dtype=np.float32), counts, labels.astype(np.float32))
        terms = model.latent(counts)
        _, directions = np.linalg.eigh(terms.T @ terms)
        model.projection = np.ascontiguousarray(directions[:, ::-1][:, :DIMENSIONS])
        model.vectors = model.latent(counts)
        return model

    def latent(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors; a document without words stays zero.  Words, shapes and the share of
        repeated words weigh the same."""
        terms = np.sqrt(counts) * self.weights
        terms[:, -1] = np.sqrt(counts[:, -1] / np.maximum(counts[:, :_WORDS].sum(axis=1), 1))
        for part in (slice(0, _WORDS), slice(_WORDS, _TERMS - 1)):
            terms[:, part] /= np.maximum(np.linalg.norm(terms[:, part], axis=1, keepdims=True), 1e-9)
        found = terms @ self.projection
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """Share of label 1 among the nearest labelled documents, by similarity.  Texts that
        resemble none get the share among all labelled documents, or 0.5 if there are none."""
        usual = float(self.labels.mean()) if len(self.labels) else 0.5
        if not len(self.labels):
            return np.full(len(texts), usual)
        out, k = [], min(NEIGHBOURS, len(self.labels))
        for at in range(0, len(texts), _BLOCK):
            near = self.latent(np.stack([term_counts(t) for t in texts[at : at + _BLOCK]])) @ self.vectors.T
            best = np.argpartition(near, -k, axis=1)[:, -k:]
            weight = np.maximum(np.take_along_axis(near, best, axis=1), 0).astype(np.float64)
            total = weight.sum(axis=1)
            share = (weight * self.labels[best]).sum(axis=1) / np.maximum(total, 1e-9)
            out.append(np.where(total > 1e-6, share, usual))
        return np.clip(np.concatenate(out), 0, 1) if out else np.zeros(0)


def train(docs: DataFrame, labels: DataFrame, most: int = LABELLED_DOCUMENTS) -> NeighbourVote:
    """Fit on about ``most`` of the labelled documents (``labels``: ``doc_id``, ``quality``)."""
    some = labelled_sample(docs, labels.filter("quality IS NOT NULL").select("doc_id", "quality"), most)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"quality": b["quality"], "counts": [term_counts(t).tobytes() for t in b["text"]]})

    rows = some.select("quality", F.col("text").cast("binary").alias("text")).mapInPandas(count, "quality double, counts binary").collect()
    counts = np.frombuffer(b"".join(r.counts for r in rows), np.float32).reshape(-1, _TERMS)
    return NeighbourVote.fit(counts, np.array([r.quality for r in rows])) if rows else NeighbourVote(*(np.zeros(0),) * 4)


def quality_score(model: NeighbourVote, docs: DataFrame) -> Column:
    """A column that scores the whole ``text`` of every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for some in texts:
            yield pd.Series(shared.value.score(some.tolist()), dtype="float64")

    return F.pandas_udf(score, "double")(F.col("text").cast("binary"))
