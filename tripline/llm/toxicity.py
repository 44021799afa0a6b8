"""Toxic spans by a linear-chain conditional random field, and document scores from its marginals."""

from __future__ import annotations

import math
import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.shared import WORD, map_text

#: Labelled documents per class, and segments of them, that the model is fitted on at most.
PER_CLASS = 2000
SEGMENTS = 4000
#: Words of a segment, and its most bytes: segments with longer words are not drawn for training.
SEGMENT = 40
SEGMENT_BYTES = 8000
#: What a trait of words needs to label tokens: a share of the toxic documents, enough of them that chance would
#: hardly put it into these alone (in natural logarithms), and how few clean documents may have it.
MIN_SHARE = 0.03
MIN_SURPRISE = 12
PURITY = 0.9

_OUTER = b".,;:!?\"'()[]{}<>#$%&*|/_-"
_BLOCK = 256
_TOKENS = 400_000
_CACHED = 400_000
_STEPS = 60


class Model(NamedTuple):
    """Weights of word traits for the toxic state, and log potentials of starts and transitions (from, to)."""

    weights: dict[str, float]
    start: np.ndarray
    moves: np.ndarray


def traits(word: bytes) -> list[str]:
    """What the field knows of a word: itself in lower case without outer punctuation, and its beginnings."""
    bare = word.strip(_OUTER).decode("utf-8", "replace").lower()
    return [f"={bare}", *[bare[:k] for k in range(3, min(len(bare), 8) + 1)]]


class _Emissions(dict):
    """Score of each word for the toxic state; forgets when full."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights
        self.heads = {t.removeprefix("=")[:3] for t in weights}

    def __missing__(self, word: bytes) -> float:
        if len(self) >= _CACHED:
            self.clear()
        score = self.weights[""]
        if word.strip(_OUTER).decode("utf-8", "replace").lower()[:3] in self.heads:
            score += sum(self.weights.get(trait, 0.0) for trait in traits(word))
        self[word] = score
        return score


def _steps(model: Model, emissions: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Potentials (from, to, token); where a text begins they do not depend on the state before."""
    moves, start = np.exp(model.moves), np.exp(model.start)
    steps = np.where(first, start[None, :, None], moves[:, :, None])
    lift = np.exp(np.clip(emissions, -30, 30))
    steps[:, 1] *= lift
    return steps / (1 + lift)


def _messages(steps: np.ndarray) -> np.ndarray:
    """State shares (state, token) after each step of the chain, forwards.

    The chain is cut into blocks that are worked through side by side: first
    for either state before a block, then, once these are known, for good.
    """
    n = steps.shape[2]
    blocks = -(-n // _BLOCK)
    padded = np.zeros((2, 2, blocks * _BLOCK))
    padded[0, 0] = padded[1, 1] = 1
    padded[:, :, :n] = steps
    by_place = np.ascontiguousarray(padded.reshape(2, 2, blocks, _BLOCK).transpose(3, 0, 1, 2))
    whole = np.repeat(np.eye(2)[:, :, None], blocks, axis=2)
    for step in by_place:
        whole = whole[:, :1] * step[:1] + whole[:, 1:] * step[1:]
        whole /= whole[0, 0] + whole[0, 1] + whole[1, 0] + whole[1, 1]
    before, a, b = np.empty((2, blocks)), 0.5, 0.5
    for k, (p, q, r, s) in enumerate(whole.reshape(4, -1).T.tolist()):
        before[:, k] = a, b
        a, b = a * p + b * r, a * q + b * s
        a, b = a / (a + b), b / (a + b)
    out = np.empty((_BLOCK, 2, blocks))
    for place, step in enumerate(by_place):
        before = before[0] * step[0] + before[1] * step[1]
        before /= before[0] + before[1]
        out[place] = before
    return out.transpose(1, 2, 0).reshape(2, -1)[:, :n]


def _forward_backward(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward state shares of every token."""
    after = np.concatenate([steps[:, :, 1:], np.ones((2, 2, 1))], axis=2)
    return _messages(steps), _messages(after[:, :, ::-1].swapaxes(0, 1))[:, ::-1]


def marginals(model: Model, emissions: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The chance of the toxic state for every token of texts that begin where `first` is true."""
    if not len(emissions):
        return np.zeros(0)
    ahead, back = _forward_backward(_steps(model, emissions, first))
    toxic = ahead[1] * back[1]
    return toxic / (toxic + ahead[0] * back[0])


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn the field from documents that `labels` (doc_id, label) marks as toxic (1) or clean (0).

    Labels of documents become labels of tokens: a token is toxic if it is
    in a toxic document and has a trait that hardly any clean document has.
    The field is then trained on segments of those documents. Both use at
    most PER_CLASS documents of each class, drawn at random by doc_id.
    Without toxic ones, or without any labels, every text scores near 0.
    """
    drawn = [
        labels.where(F.col("label") == label).select("doc_id", "label").orderBy(F.xxhash64("doc_id")).limit(PER_CLASS)
        for label in (0, 1)
    ]
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id")

    def distinct_traits(texts: list[bytes]) -> list[list[str]]:
        return [sorted({t for w in set(text.split()) for t in traits(w)}) for text in texts]

    by_trait = map_text(sample, distinct_traits, "array<string>", ["label"]).select("label", F.explode("out").alias("trait"))
    clean, toxic = (side.count() for side in drawn)
    enough = MIN_SURPRISE / math.log((clean + max(toxic, 1) + 1) / max(toxic, 1))
    counts = by_trait.groupBy("trait").agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
    telling = counts.where(
        (F.col("toxic") >= max(enough, MIN_SHARE * toxic)) & (F.col("toxic") >= PURITY * F.col("n"))
    )
    marks = {r.trait for r in telling.select("trait").collect()}

    def segments(texts: list[bytes]) -> list[list[str]]:
        cut = ([b" ".join(words[i : i + SEGMENT]) for i in range(0, len(words), SEGMENT)] for words in map(bytes.split, texts))
        return [[part.decode("utf-8", "replace") for part in parts if len(part) <= SEGMENT_BYTES] for parts in cut]

    parts = map_text(sample, segments, "array<string>", ["label"]).select("label", F.explode("out").alias("part"))
    rows = parts.orderBy(-F.col("label"), F.xxhash64("part")).limit(SEGMENTS // 2)
    rows = rows.unionByName(parts.where("label = 0").orderBy(F.xxhash64("part")).limit(SEGMENTS // 2)).collect()
    return _train([(part.encode().split(), label) for label, part in rows], marks)


def _train(segments: list[tuple[list[bytes], int]], marks: set[str]) -> Model:
    """Maximise the likelihood of the token labels that `marks` give, by Adam with a small penalty on weights."""
    segments = [s for s in segments if s[0]]
    words, names = {}, {"": 0}
    pairs, tokens, truth, first = [], [], [], []
    for part, toxic in segments:
        for i, word in enumerate(part):
            if word not in words:
                known = traits(word)
                words[word] = (len(words), not marks.isdisjoint(known))
                pairs += [(words[word][0], names.setdefault(t, len(names))) for t in ["", *known]]
            tokens.append(words[word][0])
            truth.append(toxic and words[word][1])
            first.append(i == 0)
    if not any(truth):
        return Model({"": -10.0}, np.zeros(2), np.zeros((2, 2)))
    tokens, truth, first = np.array(tokens), np.array(truth, int), np.array(first)
    of_word, of_name = np.array(pairs).T

    inner = np.flatnonzero(~first)
    seen_moves = np.bincount(2 * truth[inner - 1] + truth[inner], minlength=4)
    seen_start = np.bincount(truth[first], minlength=2)
    values, mean, square = np.zeros(len(names) + 6), 0.0, 0.0
    for step in range(1, _STEPS + 1):
        weights, start, moves = values[:-6], values[-6:-4], values[-4:].reshape(2, 2)
        by_word = np.bincount(of_word, weights[of_name], len(words))
        steps = _steps(Model({}, start, moves), by_word[tokens], first)
        ahead, back = _forward_backward(steps)
        chance = ahead * back
        chance /= chance.sum(0)
        moved = ahead[:, None, inner - 1] * steps[:, :, inner] * back[None, :, inner]
        moved /= moved.sum((0, 1))
        miss = np.bincount(tokens, truth - chance[1], len(words))
        slope = np.concatenate(
            [np.bincount(of_name, miss[of_word], len(names)), seen_start - chance[:, first].sum(1), seen_moves - moved.sum(2).ravel()]
        )
        slope -= 0.1 * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values = values + 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = {name: float(values[i]) for name, i in names.items() if not name or abs(values[i]) > 0.2}
    return Model(weights, values[-6:-4], values[-4:].reshape(2, 2))


def tag(model: Model, texts: list[bytes], emissions: _Emissions) -> list[dict]:
    """Score and offending spans of each text."""
    out, words, at = [], [], 0
    while at < len(texts):
        words = []
        while at < len(texts) and (not words or sum(map(len, words)) < _TOKENS):
            words.append(texts[at].split())
            at += 1
        ends = np.cumsum([len(w) for w in words])
        scores = np.fromiter((emissions[w] for part in words for w in part), np.float64, ends[-1])
        first = np.zeros(len(scores), bool)
        first[[e - len(w) for e, w in zip(ends, words) if w]] = True
        toxic = marginals(model, scores, first)
        for k, end in enumerate(ends):
            chance = toxic[end - len(words[k]) : end]
            bad = np.flatnonzero(chance >= 0.5)
            score = 1 - np.prod(1 - chance[bad]) if len(bad) else chance.max(initial=0.0)
            out.append({"score": float(score), "spans": _spans(texts[at - len(words) + k], set(bad.tolist()))})
    return out


def _spans(text: bytes, places: set[int]) -> list[dict]:
    """Character offsets of the words at `places`."""
    if not places:
        return []
    found = enumerate(re.finditer(WORD, text.decode("utf-8", "replace")))
    return [{"begin": m.start(), "end": m.end()} for i, m in found if i in places]


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score, spans) for every document of `docs` (doc_id, text).

    spans holds the character offsets of words that are toxic rather than
    not. score is the chance that any of them is; without such words it is
    the highest chance of one word. Texts without words, NULL included,
    score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    kept: list = []

    def run(texts: list[bytes]) -> list[dict]:
        if not kept:
            known = Model(*shared.value)
            kept.extend((known, _Emissions(known.weights)))
        return tag(kept[0], texts, kept[1])

    kind = "struct<score: double, spans: array<struct<begin: int, end: int>>>"
    return map_text(docs, run, kind, ["doc_id"]).select("doc_id", "out.score", "out.spans")
