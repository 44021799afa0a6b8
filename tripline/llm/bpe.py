"""Byte-pair encoding and decoding by a segment tree over the ranks of neighbouring pairs."""

from __future__ import annotations

import json
import os
import unicodedata
from collections import defaultdict
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tripline.llm.shared import map_text

#: The vocabulary file used by default, in the folder that TOKENIZER_DIR names.
VOCABULARY = "word_bpe_49k.json"
_CACHED = 500_000
_TOGETHER = 1024  # texts whose new words are learned together
_CELLS = 1 << 17  # leaves of the trees that are worked on side by side
_STRETCH = regex.compile(r"\S+")
_CONTROLS = "\x1c\x1d\x1e\x1f"  # str.split takes these for white space, the vocabulary does not
_NEVER = 1 << 62
_NONE = 0xFFFF


class Codec:
    """Encodes and decodes with a lower-casing word vocabulary in the format of the tokenizers library."""

    def __init__(self, definition: str):
        described = json.loads(definition)
        model = described["model"]
        self.suffix = model["end_of_word_suffix"]
        self.ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        stem = lambda left, right: self.ids[left.removesuffix(self.suffix) + right]
        table = sorted(
            (self.ids[left] << 16 | self.ids[right], rank, stem(left, right))
            for rank, (left, right) in enumerate(model["merges"])
        )
        self.pairs, self.ranks, self.merged = np.array(table, np.int64).T.copy()
        split = next(p for p in described["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        self.parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.letter = np.array([self.ids[c] for c in _byte_letters()])
        self.last_letter = np.array([self.ids[c + self.suffix] for c in _byte_letters()])
        self.known: dict[str, bytes] = {}  # ids as 32-bit integers, a third of the space of a tuple

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of whole texts; the strings of special tokens become these."""
        return [ids.tolist() for ids in self.encode_compact(texts)]

    def encode_compact(self, texts: list[str]) -> list[np.ndarray]:
        """What `encode` gives, as arrays of 32-bit integers."""
        out = []
        for at in range(0, len(texts), _TOGETHER):
            split = [self._split(text) for text in texts[at : at + _TOGETHER]]
            if len(self.known) > _CACHED:
                self.known.clear()
            self._learn(set(filterfalse(self.known.__contains__, chain.from_iterable(split))))
            out += [np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), np.int32) for chunks in split]
        return out

    def _split(self, text: str) -> list[str]:
        """Stretches without white space, which no token crosses, and special tokens."""
        stretches = _STRETCH.findall if any(c in text for c in _CONTROLS) else str.split
        if "<|" not in text:
            return stretches(text)
        return list(chain.from_iterable((p,) if p in self.special else stretches(p) for p in self.parts.split(text)))

    def decode(self, ids: list[int]) -> str:
        """The tokens' own strings, word ends and special tokens included, joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, ids))

    def _learn(self, chunks: set[str]) -> None:
        """Add the token ids of new stretches to `known`, working on words of like length together."""
        chunks = list(chunks - self.special.keys())
        plain = unicodedata.normalize("NFC", "\n".join(chunks)).replace("Σ", "σ").lower().split("\n")
        words = dict(zip(chunks, map(self.pieces.findall, plain)))
        classes, ids = defaultdict(list), {}
        for word in set(chain.from_iterable(words.values())):
            classes[(len(word.encode()) + 1).bit_length()].append(word)
        for bits, members in classes.items():
            for at in range(0, len(members), max(1, _CELLS >> bits)):
                part = members[at : at + max(1, _CELLS >> bits)]
                ids.update(zip(part, self._merge(part, 1 << bits)))
        self.known.update({token: np.int32(i).tobytes() for token, i in self.special.items()})
        for chunk, found in words.items():
            self.known[chunk] = ids[found[0]] if len(found) == 1 else b"".join(map(ids.__getitem__, found))

    def _find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each pair in the table of merges, and whether it is there."""
        wanted = left << 16 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return at, self.pairs[at] == wanted

    def _merge(self, words: list[str], size: int) -> list[bytes]:
        """Merge each word's leftmost pair of the lowest rank until none is left, many words side by side.

        A word has a segment tree with `size` leaves. Leaf i holds rank and
        place of the pair that begins at i, each node the least below it, so
        the root names the next merge. A merge changes three leaves and the
        nodes above them. An empty place at either end of a word has no pairs.
        """
        count, levels = len(words), size.bit_length() - 1
        parts = np.full((count, size), _NONE)
        coded = [word.encode() for word in words]
        lengths, letters = np.fromiter(map(len, coded), int, count), np.frombuffer(b"".join(coded), np.uint8)
        place = np.arange(size)
        parts[(place > 0) & (place <= lengths[:, None])] = self.letter[letters]
        parts[np.arange(count), lengths] = self.last_letter[letters[np.cumsum(lengths) - 1]]
        after = np.tile(np.arange(1, size + 1), (count, 1))
        before = np.tile(np.arange(-1, size - 1), (count, 1))
        tree = np.full((count, 2 * size), _NEVER)

        def leaf(left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
            at, there = self._find(left, right)
            return np.where(there, self.ranks[at] * size + place, _NEVER)

        tree[:, size:-1] = leaf(parts[:, :-1], parts[:, 1:], np.arange(size - 1))
        for level in range(levels - 1, -1, -1):
            low = 1 << level
            tree[:, low : 2 * low] = np.minimum(tree[:, 2 * low : 4 * low : 2], tree[:, 2 * low + 1 : 4 * low : 2])
        while len(row := np.flatnonzero(tree[:, 1] < _NEVER)):
            left = tree[row, 1] % size
            right = after[row, left]
            at, _ = self._find(parts[row, left], parts[row, right])
            parts[row, left], parts[row, right] = self.merged[at], _NONE
            follower, leader = after[row, right], before[row, left]
            after[row, left], before[row, follower] = follower, left
            node = size + np.stack([right, left, leader])
            tree[row, node[0]] = _NEVER
            tree[row, node[1]] = leaf(parts[row, left], parts[row, follower], left)
            tree[row, node[2]] = leaf(parts[row, leader], parts[row, left], leader)
            for _ in range(levels):
                node >>= 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
        full = parts != _NONE
        ids, ends = parts[full].astype(np.int32).tobytes(), np.cumsum(4 * full.sum(1)).tolist()
        return [ids[begin:end] for begin, end in zip([0, *ends], ends)]


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself if printable in Latin-1, else the next from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def read_vocabulary(path: str | None = None) -> str:
    """The definition in a vocabulary file, by default VOCABULARY in the folder of TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, definition: str) -> DataFrame:
    """(doc_id, ids) for every document of `docs` (doc_id, text); NULL counts as empty, which has no ids."""
    return _mapped(docs, definition, lambda codec, texts: _ids(codec, texts), "array<int>").withColumnRenamed("out", "ids")


def round_trip(docs: DataFrame, definition: str) -> DataFrame:
    """(doc_id, ids, decoded): what `encode` gives, and the text that decoding these ids gives back."""

    def run(codec: Codec, texts: list[bytes]) -> pa.Array:
        ids = _ids(codec, texts)
        decoded = pa.array((codec.decode(row.tolist()) for row in ids), pa.string())
        return pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), decoded], ["ids", "decoded"])

    return _mapped(docs, definition, run, "struct<ids: array<int>, decoded: string>").select("doc_id", "out.ids", "out.decoded")


def _ids(codec: Codec, texts: list[bytes]) -> list[np.ndarray]:
    return codec.encode_compact([t.decode("utf-8", "replace") for t in texts])


def _mapped(docs: DataFrame, definition: str, make, kind: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    kept: list[Codec] = []

    def run(texts: list[bytes]):
        if not kept:
            kept.append(Codec(shared.value))
        return make(kept[0], texts)

    return map_text(docs, run, kind, ["doc_id"])
