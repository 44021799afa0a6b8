"""The language model against a plain recursive version, on small made-up texts with odd rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from tripline.llm import katz

SCHEMA = "doc_id bigint, text string, w int, h string, n int, p string"


def words_of(text):
    return [*(text or "").encode().lower().split(), b""]


def plain_model(texts, order, factors):
    """A function (context, word) -> chance, worked out from dictionaries of counts."""
    counts = defaultdict(Counter)
    for text in texts:
        words = [None] * (order - 1) + words_of(text)
        for i in range(order - 1, len(words)):
            for k in range(order):
                counts[tuple(words[i - k : i])][words[i]] += 1
    kept = lambda k, c: c * factors[k][c - 1] if c <= katz.TRUSTED else c

    def chance(context, word):
        after = counts.get(context)
        if after is None:
            return chance(context[1:], word)
        k, total = len(context), sum(after.values())
        spare = total - sum(kept(k, c) for c in after.values())
        total += spare < 1e-9
        if word in after:
            return kept(k, after[word]) / total
        left = 1 - sum(kept(k, c) for c in after.values()) / total
        return left / (1 - sum(chance(context[1:], w) for w in after)) * chance(context[1:], word) if context else left

    return chance, counts


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_equal_a_plain_recursion(spark, monkeypatch, order):
    draw = random.Random(order)
    text = lambda n: " ".join(draw.choice("aaaabbbcdefgé") for _ in range(n))
    train = [None, "", " \n", "A b", *(text(draw.randint(1, 30)) for _ in range(25)), text(2000), *["a b c d"] * 9]
    asked = [*train, "zz a b zz", "never seen", "a b c zz d e"]
    factors = [[c / (c + 1 + k / 4) for c in range(1, katz.TRUSTED + 1)] for k in range(order)]
    given = iter(factors)
    monkeypatch.setattr(katz, "discounts", lambda counted: next(given))
    table = lambda texts: spark.createDataFrame([(i, t, 1, "h", 2, None) for i, t in enumerate(texts)], SCHEMA)
    model = katz.fit(table(train), order)
    assert katz.load(spark, model.folder) == model
    chance, counts = plain_model(train, order, factors)
    seen = counts[()]
    got = {r.doc_id: r for r in katz.score(table(asked), model).collect()}
    assert len(got) == len(asked) and model.tokens == sum(seen.values()) and model.words == len(seen)
    for i, t in enumerate(asked):
        words = [None] * (order - 1) + words_of(t)
        want = sum(math.log10(chance(tuple(words[j - order + 1 : j]), words[j])) for j in range(order - 1, len(words)))
        base = sum(math.log10((seen[w] + 1) / (model.tokens + model.words + 1)) for w in words_of(t))
        assert got[i].score == pytest.approx(want, rel=1e-9) and got[i].base_score == pytest.approx(base, rel=1e-9)
        assert (got[i].n_tokens, got[i].n_known) == (len(words_of(t)), sum(w in seen for w in words_of(t)))


def test_empty_tables_and_repeated_ids(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, None), (2, "")], "doc_id bigint, text string")
    nothing = katz.fit(docs.limit(0))
    assert {r.doc_id: (r.n_tokens, r.n_known, r.score) for r in katz.score(docs, nothing).collect()} == {1: (4, 0, 0), 2: (1, 0, 0)}
    assert katz.score(docs.limit(0), katz.fit(docs)).count() == 0


def test_one_uneven_count_keeps_the_discounts(spark):
    """More counts of 5 than of 4, and the factors still come from the counts of counts."""
    numbers = {1: 20_000, 2: 2_600, 3: 700, 4: 220, 5: 250, 6: 80, 7: 50, 9: 25, 14: 6, 30: 1}
    counted = spark.createDataFrame([(c,) for c, n in numbers.items() for _ in range(n)], "c bigint")
    factors = katz.discounts(counted)
    assert factors == sorted(factors) and 0 < factors[0] < 0.3 and factors[-1] < 1


@pytest.mark.parametrize("order", [2, 3, 4])
def test_followers_of_frequent_words_fill_several_parts(spark, order):
    draw = random.Random(order)
    texts = [" ".join(draw.choice("aaaaabbcdefgh") for _ in range(draw.randint(0, 40))) for _ in range(60)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    asked = docs.union(spark.createDataFrame([(100, "a a a zz a h g f"), (101, "zz zz a")], docs.schema))
    whole, parted = katz.fit(docs, order), katz.fit(docs, order, part=90)
    assert whole.parts == 1 and parted.parts > 10 and len(parted.spread) > 1
    assert parted.factors == whole.factors
    want = {r.doc_id: r for r in katz.score(asked, whole).collect()}
    for r in katz.score(asked, parted).collect():
        assert r[1:3] == want[r.doc_id][1:3] and r[3:] == pytest.approx(want[r.doc_id][3:], rel=1e-9)


def test_the_model_takes_less_space_than_its_texts(spark):
    draw = random.Random(0)
    words = ["".join(draw.choice("abcdefgh") for _ in range(7)) for _ in range(3000)]
    texts = [" ".join(words[int(3000 * draw.random() ** 3)] for _ in range(1000)) for _ in range(100)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    model = katz.fit(docs)
    size = sum(file.stat().st_size for file in Path(model.folder.removeprefix("file:")).rglob("*.parquet"))
    assert size < sum(map(len, texts))
