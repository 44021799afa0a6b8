"""Packing against the tokenizers library and the rules for sequences, on small made-up texts with odd rows."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tripline.llm import bpe, packing

SCHEMA = "doc_id bigint, text string, length int, piece string"


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: NULL, empty, blank, repeated, very long, with the string of a special token; and clashing column names."""
    draw = random.Random(5)
    text = lambda n: "".join(draw.choice("abc é1,.\n日😀'sT") for _ in range(n))
    texts = [None, "", " \n\t ", "a<|endoftext|>b", "x" * 5000, " " * 3000, text(40_000), *(text(draw.randint(1, 300)) for _ in range(150))]
    texts += ["one text that many documents share"] * 60
    return spark.createDataFrame([(i, t, 1, "p") for i, t in enumerate(texts)] + [(3, "again", 1, None)] * 2, SCHEMA)


def test_pieces_hold_the_library_ids_and_fill_sequences(docs, vocabulary):
    from tokenizers import Tokenizer

    library, want = Tokenizer.from_str(vocabulary), Counter()
    for row in docs.collect():
        ids = np.array(library.encode(row.text or "", add_special_tokens=False).ids + [2], "<u4")
        first = (len(ids) - 1) % 128 + 1
        cuts = [0, *range(first, len(ids) + 1, 128)]
        for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
            want[row.doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop])] += 1
    got = packing.pack(docs, vocabulary, 128).collect()
    assert Counter(tuple(r[:5]) for r in got) == want
    held = defaultdict(list)
    for r in got:
        held[r.sequence_id].append((r.offset, r.length))
    for spans in held.values():
        ends = [0, *np.cumsum([length for _, length in sorted(spans)])]
        assert [offset for offset, _ in sorted(spans)] == ends[:-1] and ends[-1] <= 128
    assert len(held) <= 1.02 * sum(r.length for r in got) / 128 + 1


def test_an_empty_table_gives_no_sequences(docs, vocabulary):
    assert packing.pack(docs.limit(0), vocabulary).count() == 0


@pytest.mark.parametrize("counts", [[0, 0, 0, 0, 7], [0, 9, 0, 0, 0], [0, 5, 3, 4, 2], [0, 0, 0, 5, 0], [0] * 5])
def test_plans_place_every_piece_once(counts):
    made = packing.plan(np.array(counts))
    assert made.sequences >= sum(n * c for n, c in enumerate(counts)) / 4
    placed = Counter()
    for i, key in enumerate(made.key):
        length, first = divmod(int(key), 1 << 40)
        after = int(made.key[i + 1]) if i + 1 < len(made.key) and made.key[i + 1] >> 40 == length else (length << 40) + counts[length]
        for k in range(after - int(key)):
            placed[int(made.sequence[i]) + k] += length
    assert sum(placed.values()) == sum(n * c for n, c in enumerate(counts)) and max(placed.values(), default=0) <= 4


def test_fitted_repeats_are_never_negative_and_use_up_what_patterns_can(spark):
    counts = np.zeros(65)
    counts[[10, 20, 34, 32, 64]] = [100, 100, 100, 50, 7]
    ways = packing.patterns(np.flatnonzero(counts), 64)
    times = packing.fit_repeats(ways, counts)
    used = sum(t * np.bincount(w, minlength=65) for t, w in zip(times, ways))
    assert times.min() >= 0 and np.allclose(used[1:], counts[1:], atol=2)
