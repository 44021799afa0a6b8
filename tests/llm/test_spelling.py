"""Spelling variants against a brute-force comparison of all words, made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from tripline.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts):
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        forms[w] = best if best and counts[best] >= 10 * counts[w] else None

    def root(w):
        return root(forms[w]) if forms[w] else w

    return {w: (n, forms[w], root(w), len(near[w]), counts.get(forms[w])) for w, n in counts.items()}


def made_up_words():
    draw = random.Random(11)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(7, 9))) for _ in range(250)}
    words |= {"aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "zzzzzzz", "b" * 99, "b" * 100, "b" * 101, "b" * 102, "b" * 50 + "c" + "b" * 50}
    words |= {"q" * 3000 + "r" + "q" * 3000, "q" * 6000, "q" * 6001, "ÿÿÿÿÿÿÿ", "ÿÿÿÿÿÿ÷"}
    return {w: draw.choice([1, 2, 3, 40, 500, 6000]) for w in sorted(words)}


def test_groups_equal_brute_force(spark):
    counts = made_up_words()
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n bigint, node string")
    got = {r.word: (r.n, r.form, r.root, r.n_near, r.form_n) for r in spelling.group(words).collect()}
    assert got == expected(counts)
    assert len({r[2] for r in got.values()}) < len(got)


def test_empty_table_and_words_without_neighbours(spark):
    schema = "word string, n bigint"
    assert spelling.group(spark.createDataFrame([], schema)).count() == 0
    alone = spelling.group(spark.createDataFrame([("lonesome", 5)], schema)).collect()
    assert [tuple(r) for r in alone] == [("lonesome", 5, None, "lonesome", 0, None)]


def test_words_are_counted_over_whole_texts(spark):
    texts = [None, "", "Éclairs ÉCLAIRS éclairs", "straight-forward, straight FORWARDS1forwards", "short word", "longest " * 20_000, "longest"]
    docs = spark.createDataFrame([(i, t, "w", 1) for i, t in enumerate(texts * 2)], "doc_id bigint, text string, word string, n int")
    want = Counter()
    for text in texts * 2:
        want.update(w for w in re.findall("[A-Za-zÀ-ÿ]+", (text or "").encode().lower().decode()) if len(w) >= 7)
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == {w: n for w, n in want.items() if n > 1}
    assert spelling.count_words(docs.limit(0)).count() == 0
