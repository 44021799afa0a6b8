"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.components import connected_components
from tripline.llm.shared import cut, map_text, runs

#: Most table entries under one key that one task compares with each other; more are dealt out in blocks.
BLOCK = 8192
_CHUNK = 1 << 16


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of whole texts, as a signed 64-bit number.

    Words are lower-cased (A to Z) and joined into shingles of `shingle`
    words, repeats included. A bit is 1 if over half the shingles' XXH64
    hashes (seed 42) have it. A text of fewer words is one shingle; one
    without words has fingerprint 0.
    """
    return map_text(docs, lambda texts: [_fingerprint(t, shingle) for t in texts], "bigint", ["doc_id"]).withColumnRenamed(
        "out", "fingerprint"
    )


def _fingerprint(text: bytes, shingle: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _CHUNK):
        hashes = [
            xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle]), 42) for i in range(at, min(n, at + _CHUNK))
        ]
        ones += np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Edges (a, b) that connect all of `prints` (node, fingerprint) within `max_distance` bits.

    Fingerprints must be distinct. They are cut into max_distance // 2 + 1
    segments, so two close ones differ by at most one bit in some segment.
    Each is entered under the value of every segment and looked up under the
    values that clear one set bit, which is the half of the Hamming ball
    that finds each pair once. Full distances are then verified. Of the
    links under one key, a spanning forest is returned, never all pairs.
    """
    count = max_distance // 2 + 1
    bounds = [64 * i // count for i in range(count + 1)]
    entries = None
    for segment, (low, high) in enumerate(zip(bounds, bounds[1:])):
        mask = (1 << (high - low)) - 1
        value = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit(mask if mask < 1 << 63 else -1))
        probes = F.filter(
            F.array(F.lit(0), *(F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(high - low))),
            lambda bit: (bit == 0) | (value.bitwiseAND(bit) != 0),
        )
        part = prints.select("node", "fingerprint", value.alias("value"), F.explode(probes).alias("bit")).select(
            F.xxhash64(F.lit(segment), F.col("value").bitwiseXOR(F.col("bit"))).alias("key"),
            "node",
            "fingerprint",
            (F.col("bit") == 0).alias("own"),
        )
        entries = part if entries is None else entries.unionByName(part)

    crowded = cut(
        entries.groupBy("key").count().where(F.col("count") > BLOCK).select("key", F.ceil(F.col("count") / BLOCK).alias("n"))
    )
    if crowded.isEmpty():
        blocks = entries
    else:
        mine = F.pmod(F.xxhash64("fingerprint"), "n")
        pairs = F.transform(
            F.sequence(F.lit(0), F.col("n") - 1), lambda other: F.xxhash64("key", F.least(mine, other), F.greatest(mine, other))
        )
        dealt = entries.join(crowded, "key").select(F.explode(pairs).alias("key"), "node", "fingerprint", F.lit(True).alias("own"))
        blocks = entries.join(crowded, "key", "left_anti").unionByName(dealt)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if rest is not None:
                columns = [np.concatenate(pair) for pair in zip(rest, columns)]
            last = np.searchsorted(columns[0], columns[0][-1]) if len(columns[0]) else 0
            rest = [c[last:] for c in columns]
            yield _linked([c[:last] for c in columns], max_distance)
        if rest is not None:
            yield _linked(rest, max_distance)

    return blocks.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a bigint, b bigint").distinct()


def _linked(columns: list[np.ndarray], most: int) -> pa.RecordBatch:
    """Verified links between entries under equal keys, from whole groups sorted by key."""
    keys, nodes, prints, own = columns
    starts, ends = runs(keys)
    full = np.flatnonzero((ends - starts > 1) & (np.add.reduceat(own, starts, dtype=int) > 0)) if len(keys) else []
    prints, found = prints.view(np.uint64), [np.zeros((2, 0), np.int64)]
    for k in full:
        rest, reached = np.arange(starts[k], ends[k]), []
        while len(rest):
            if reached:
                at = reached.pop()
            else:
                at, rest = rest[0], rest[1:]
            near = np.bitwise_count(prints[rest] ^ prints[at]) <= most
            if near.any():
                reached.extend(rest[near])
                found.append(np.stack([np.full(near.sum(), nodes[at]), nodes[rest[near]]]))
                rest = rest[~near]
    a, b = np.concatenate(found, axis=1)
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document of `docs` (doc_id, text).

    component_id is the smallest doc_id that can be reached over fingerprints
    within `max_distance` bits, the document's own included. Equal
    fingerprints are linked once, through their smallest doc_id. NULL texts
    count as empty; an empty table gives an empty result.
    """
    prints = cut(fingerprints(docs, shingle))
    classes = cut(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    components = connected_components(links(classes, max_distance))
    named = classes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
