"""Words and n-grams as numpy arrays inside tasks, and their packed form for shuffles and tables."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

#: Words of more bytes than this are hashed one at a time.
LONG = 64
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Well spread 64-bit values, different ones for different `x`."""
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> _HALF
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of `texts`, A to Z lower-cased, and how many words each text has."""
    buffer = b"\n" + b"\n".join(texts).lower() + b"\n" + bytes(8)
    t = np.frombuffer(buffer, np.uint8)[:-8]
    space = (t - np.uint8(9) < 5) | (t == 32)
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, size = edges[::2], edges[1::2] - edges[::2]
    eights = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    hashes = mix(size.astype(np.uint64)) ^ (eights[starts] & _MASKS[np.minimum(size, 8)])
    hashes = mix(hashes)
    rest = np.flatnonzero((size > 8) & (size <= LONG))
    for at in range(8, LONG, 8):
        hashes[rest] = mix(hashes[rest] ^ (eights[starts[rest] + at] & _MASKS[np.minimum(size[rest] - at, 8)]))
        rest = rest[size[rest] > at + 8]
    for i in np.flatnonzero(size > LONG).tolist():
        word = buffer[starts[i] : starts[i] + size[i]]
        hashes[i] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
    ends = np.cumsum([len(text) + 1 for text in texts])
    return hashes, np.diff(np.searchsorted(starts, ends, "right"), prepend=0)


def packed(*columns: np.ndarray) -> bytes:
    """Columns of one type and length, compressed with the bytes of equal weight side by side."""
    table = np.stack(columns)
    planes = table.view(np.uint8).reshape(*table.shape, table.itemsize).transpose(0, 2, 1).tobytes()
    return len(planes).to_bytes(8, "little") + pa.Codec("zstd", 1).compress(planes, asbytes=True)


def unpacked(data: bytes, columns: int = 1, kind: type = np.uint32) -> np.ndarray:
    """The columns that `packed` was given."""
    size = int.from_bytes(data[:8], "little")
    if not size:
        return np.zeros((columns, 0), kind)
    planes = np.frombuffer(pa.Codec("zstd").decompress(data[8:], size), np.uint8)
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(planes.reshape(columns, width, -1).transpose(0, 2, 1)).view(kind)[..., 0]


def joined(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """One sortable key from two numbers of 32 bits."""
    return high.astype(np.uint64) << _HALF | low.astype(np.uint64)


def parted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two numbers that `joined` was given."""
    return (keys >> _HALF).astype(np.int64), (keys & _LOW).astype(np.uint32)


def packed_keys(keys: np.ndarray, *more: np.ndarray) -> bytes:
    """Sorted keys made by `joined`, with more columns: of the first numbers only the steps are kept."""
    high, low = parted(keys)
    return packed(np.diff(high, prepend=0).astype(np.uint32), low, *(x.astype(np.uint32) for x in more))


def unpacked_keys(data: bytes, more: int = 0) -> tuple[np.ndarray, ...]:
    steps, low, *rest = unpacked(data, 2 + more)
    return joined(np.cumsum(steps, dtype=np.uint64), low), *rest


def find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where `keys` are in the sorted `table`, and which of them are there at all."""
    if not len(table):
        return np.zeros(len(keys), int), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def summed(keys: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the whole amount of each."""
    found, at = np.unique(keys, return_inverse=True)
    return found, np.bincount(at, amounts, len(found)).astype(np.int64)


def by_key(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple]:
    """Rows of equal `key`, which stand together, as (key, iterator of dictionaries)."""
    return groupby((row for batch in batches for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()), itemgetter(key))
