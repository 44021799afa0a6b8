"""Packing of documents into sequences of fixed length, by patterns fitted to the histogram of lengths."""

from __future__ import annotations

import json
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripline.llm.bpe import _byte_letters
from tripline.llm.shared import map_text, stored

#: Token added after every document.
END = 2
#: How byte-level vocabularies of this kind split text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_CLOSE = 0.02  # the fit ends once it misses this share of all tokens
_ROUNDS = 6
_BLOCK = 200_000  # pieces of one length that are numbered together, about
_LEAST_BLOCKS = 64
_FIRST = 1 << 40  # more than there are pieces of one length


def encoding(vocabulary: str):
    """An encoder with the ids of a byte-level vocabulary, three times as fast as the library of its format."""
    import tiktoken

    described = json.loads(vocabulary)
    letters = {letter: byte for byte, letter in enumerate(_byte_letters())}
    special = {t["content"]: t["id"] for t in described["added_tokens"]}
    ranks = {bytes(map(letters.__getitem__, t)): i for t, i in described["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def pieces(docs: DataFrame, vocabulary: str, capacity: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): the token ids of `docs` (doc_id, text), cut where they exceed `capacity`.

    `vocabulary` is the text of a byte-level vocabulary file in the format of the tokenizers library.

    Only the first piece of a document may be shorter than `capacity`. NULL
    and empty texts are one piece that holds the end token alone.
    """

    coders = []

    def cut_up(texts: list[bytes]) -> pa.Array:
        if not coders:
            coders.append(encoding(vocabulary))
        ends, rows = [0], []
        for text in texts:
            ids = coders[0].encode_to_numpy(text.decode(), allowed_special="all")
            ids = np.append(ids, END).astype("<u4")
            at, stop = 0, (len(ids) - 1) % capacity + 1
            for piece in range(-(-len(ids) // capacity)):
                rows.append((piece, at, stop - at, zlib.crc32(ids[at:stop])))
                at, stop = stop, stop + capacity
            ends.append(len(rows))
        values = np.array(rows, np.int64).reshape(-1, 4).T
        names = ("piece", "start", "length", "ids_crc32")
        kinds = (np.int32, np.int64, np.int64, np.int64)
        fields = pa.StructArray.from_arrays([pa.array(v.astype(k)) for v, k in zip(values, kinds)], names)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), fields)

    kind = "array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint>>"
    return map_text(docs, cut_up, kind, ["doc_id"]).select("doc_id", F.inline("out"))


def patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """All ways to fill `capacity` exactly with one to three of `lengths`, one way a row; 0 stands for no document."""
    i, j = np.meshgrid(np.arange(capacity // 3 + 1), np.arange(capacity // 2 + 1), indexing="ij")
    k = capacity - i - j
    ways = np.stack([i, j, k], axis=-1)[(i <= j) & (j <= k)]
    return ways[np.isin(ways, np.append(lengths, 0)).all(axis=1)]


def fit_repeats(ways: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often to use each pattern, none below 0, so that the lengths used come near `counts` by least squares.

    A length's misses weigh as much as it has tokens. Each round adds the
    patterns of steepest descent that share no length, then solves for all
    patterns taken so far, dropping those that would be used less than never.
    """
    weight = np.arange(len(counts)) / (len(counts) - 1)
    goal, times = counts * weight, np.zeros(len(ways))
    taken = np.zeros(0, int)

    def uses() -> np.ndarray:
        table = np.zeros((len(counts), len(taken)))
        np.add.at(table, (ways[taken].T, np.arange(len(taken))), 1)
        return table * weight[:, None]

    for _ in range(_ROUNDS):
        missed = goal - uses() @ times[taken]
        if np.abs(missed).sum() <= _CLOSE * goal.sum():
            break
        descent = (missed * weight)[ways].sum(axis=1)
        descent[taken] = 0
        free, new = np.ones(len(counts), bool), []
        for way in np.argsort(-descent, kind="stable")[: 20 * len(counts)]:
            lengths = ways[way][ways[way] > 0]
            if descent[way] > 0 and free[lengths].all():
                free[lengths] = False
                new.append(way)
        if not new:
            break
        taken = np.append(taken, new)
        while len(taken):
            table = uses()
            best = np.linalg.solve(table.T @ table + 1e-9 * np.eye(len(taken)), table.T @ goal)
            if best.min() >= 0:
                times[taken] = best
                break
            now, bad = times[taken], best < 0
            now = now + np.min(now[bad] / (now[bad] - best[bad])) * (best - now)
            stay = ~bad | (now > 1e-9 * max(1.0, now.max()))
            times[taken] = np.where(stay, now, 0)
            taken = taken[stay]
    return times


class Plan(NamedTuple):
    """Where pieces go, as runs: piece number `key % 2^40` of length `key / 2^40` and those after it, to sequences in turn."""

    key: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int


def plan(counts: np.ndarray) -> Plan:
    """Pack counts[n] pieces of each length n into sequences of length len(counts) - 1.

    Works on counts alone, so it takes as long for many pieces as for few.
    Fitted patterns come first, with rounded repeats. What they leave is
    packed longest first, each time with the longest that still fits, and
    every such filling is repeated until one of its lengths runs out.
    """
    capacity, left, used = len(counts) - 1, counts.copy(), np.zeros(len(counts), np.int64)
    runs, sequences = [], 0

    def place(lengths: list[int], repeats: int) -> None:
        nonlocal sequences
        offset = 0
        for length in lengths:
            runs.append((length * _FIRST + used[length], sequences, offset))
            used[length] += repeats
            left[length] -= repeats
            offset += length
        sequences += repeats

    def most(lengths: list[int]) -> int:
        return min(int(left[n]) // lengths.count(n) for n in lengths)

    ways = patterns(np.flatnonzero(counts), capacity)
    times = fit_repeats(ways, counts.astype(float)) if len(ways) else np.zeros(0)
    for way in np.argsort(-times, kind="stable"):
        if times[way] < 0.5:
            break
        lengths = [int(n) for n in ways[way] if n]
        if repeats := min(round(times[way]), most(lengths)):
            place(lengths, repeats)
    while left.any():
        lengths, space, free = [], capacity, left.copy()
        while len(fitting := np.flatnonzero(free[: space + 1])):
            lengths.append(int(fitting[-1]))
            free[fitting[-1]] -= 1
            space -= lengths[-1]
        place(lengths, most(lengths))
    table = np.array(sorted(runs), np.int64).reshape(-1, 3)
    return Plan(*table.T, sequences)


def numbered(cut: DataFrame, rows: int) -> DataFrame:
    """`cut` (doc_id, piece, length, ...) with `number`: from 0 without gaps among the pieces of the same length.

    A length that many documents share, copies of one text for instance, is
    numbered in blocks that follow one another.
    """
    blocks = max(_LEAST_BLOCKS, rows // _BLOCK)
    dealt = cut.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "block").agg(F.count("*").alias("n"))
    starts = sizes.select("length", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "block").orderBy("doc_id", "piece", "ids_crc32")
    placed = dealt.withColumn("place", F.row_number().over(within) - 1).join(starts, ["length", "block"])
    return placed.withColumn("number", F.col("first") + F.col("place")).select(*cut.columns, "number")


def pack(docs: DataFrame, vocabulary: str, capacity: int = 1024) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) for every piece of `docs` (doc_id, text).

    All documents, ended by a token each, are packed into few sequences of
    at most `capacity` tokens. Pieces in one sequence follow one another
    without gaps. Rows with the same doc_id are separate documents. An empty
    table gives an empty one. Only the counts of the at most `capacity`
    lengths reach the driver.
    """
    cut = stored(pieces(docs, vocabulary, capacity))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in cut.groupBy("length").count().collect():
        counts[length] = n
    planned = plan(counts)
    rows = numbered(cut, int(counts.sum()))
    schema = cut.withColumn("sequence_id", F.lit(0).cast("bigint")).withColumn("offset", F.lit(0).cast("bigint")).schema

    def run(batches):
        for batch in batches:
            length, number = (batch.column(name).to_numpy() for name in ("length", "number"))
            key = length * _FIRST + number
            at = np.searchsorted(planned.key, key, side="right") - 1
            sequence = planned.sequence[at] + key - planned.key[at]
            columns = batch.columns[:-1] + [pa.array(sequence), pa.array(planned.offset[at])]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(run, schema)
