"""Quality scores by votes of the nearest labelled documents in a latent-semantic space."""

from __future__ import annotations

from operator import eq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.shared import map_text

#: Labelled documents per class that the model is fitted on, at most; bounds the model at any data size.
PER_CLASS = 2000
_PAIRS = 2048  # cells for pairs of bytes
DIMENSIONS = 64
NEIGHBOURS = 15
_REPEATS = 64  # terms that a word after itself counts for, since one among hundreds would drown
TERMS = _PAIRS + _REPEATS
_BLOCK = 1024
_CHUNK = 1 << 20


class Model(NamedTuple):
    """Term weights, the projection to the latent space, and the labelled vectors with their labels."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def term_counts(text: bytes) -> np.ndarray:
    """Counts of a text's terms: pairs of neighbouring bytes by hash, and words that follow themselves."""
    counts = np.zeros(TERMS, np.float32)
    codes = np.frombuffer(text, np.uint8)
    for at in range(0, len(codes) - 1, _CHUNK):
        part = codes[at : at + _CHUNK + 1].astype(np.uint32)
        pairs = ((part[:-1] * 256 + part[1:]) * np.uint32(2654435761)) >> np.uint32(21)
        counts[:_PAIRS] += np.bincount(pairs, minlength=_PAIRS)
    words = text.split()
    counts[_PAIRS:] = sum(map(eq, words, words[1:]))
    return counts


def _vectors(texts: list[bytes], weights: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Latent vectors of length one; zero for texts without terms."""
    found = np.log1p(np.array([term_counts(t) for t in texts], np.float32).reshape(-1, TERMS)) * weights
    return _unit(_unit(found) @ projection)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> Model:
    """Fit on at most `per_class` documents of each class, drawn at random by their doc_id.

    `labels` (doc_id, label) has 1 for good and 0 for bad documents. Rows
    with a NULL label or without a document are ignored.
    """
    drawn = [
        labels.where(F.col("label") == label).select("doc_id", "label").orderBy(F.xxhash64("doc_id")).limit(per_class)
        for label in (0, 1)
    ]
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id")
    rows = map_text(sample, lambda texts: [term_counts(t) for t in texts], "array<float>", ["doc_id", "label"])
    table = rows.toArrow().sort_by("doc_id")
    counts = table["out"].combine_chunks().flatten().to_numpy().reshape(-1, TERMS)
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    found = _unit(np.log1p(counts) * weights)
    _, vectors = np.linalg.eigh(found.T @ found)
    projection = np.ascontiguousarray(vectors[:, ::-1][:, :DIMENSIONS], np.float32)
    return Model(weights, projection, _unit(found @ projection), table["label"].to_numpy().astype(np.float32))


def vote(model: Model, texts: list[bytes], neighbours: int = NEIGHBOURS) -> np.ndarray:
    """Per text the mean label of its nearest labelled documents, weighted by cosine similarity."""
    scores, k = np.full(len(texts), 0.5), min(neighbours, len(model.labels))
    for at in range(0, len(texts) if k else 0, _BLOCK):
        near = _vectors(texts[at : at + _BLOCK], model.weights, model.projection) @ model.vectors.T
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, best, 1), 0).astype(np.float64) ** 8 + 1e-12
        scores[at : at + _BLOCK] = (weight * model.labels[best]).sum(1) / weight.sum(1)
    return scores


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every document of `docs` (doc_id, text); near 1 means good.

    Every text is compared with all labelled vectors, which each executor
    gets once. NULL counts as empty; without any labels the score is one half.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    return map_text(docs, lambda texts: vote(Model(*shared.value), texts), "double", ["doc_id"]).withColumnRenamed("out", "score")


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of `docs` that score at least `threshold`, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(fit(docs, labels)))
    return docs.where(good(F.col("text"), shared, threshold))


def good(text: Column, shared, threshold: float) -> Column:
    """True where a text scores at least `threshold` under the broadcast model `shared`."""

    def decide(texts: pd.Series) -> pd.Series:
        return pd.Series(vote(Model(*shared.value), [t or b"" for t in texts]) >= threshold)

    return F.pandas_udf(decide, "boolean")(text.cast("binary"))
