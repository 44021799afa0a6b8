"""Marginals of the toxic state against all sequences of states, and which words the field learns from."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from tripline.llm import toxicity


@pytest.mark.parametrize("block", [3, 256])
def test_marginals_equal_a_sum_over_all_sequences(monkeypatch, block):
    monkeypatch.setattr(toxicity, "_BLOCK", block)
    draw = np.random.default_rng(4)
    model = toxicity.Model({}, draw.normal(size=2), draw.normal(size=(2, 2)))
    texts = [draw.normal(scale=2, size=n) for n in (1, 7, 2, 10)]
    expected = []
    for lifts in texts:
        toxic, every = np.zeros(len(lifts)), 0.0
        for states in product((0, 1), repeat=len(lifts)):
            moves = sum(model.moves[pair] for pair in zip(states, states[1:]))
            weight = np.exp(model.start[states[0]] + moves + lifts @ states)
            toxic, every = toxic + weight * np.array(states), every + weight
        expected.extend(toxic / every)
    first = np.concatenate([np.arange(len(lifts)) == 0 for lifts in texts])
    assert toxicity.marginals(model, np.concatenate(texts), first) == pytest.approx(expected)
    assert len(toxicity.marginals(model, np.zeros(0), np.zeros(0, bool))) == 0


def test_training_and_scoring_split_words_alike(spark):
    """Made-up texts whose telling word holds a no-break space, some beside a very long word."""
    insult, long = "mild\u00a0zonkface", "x" * 50_000
    rows = [(i, f"some plain words {insult if i % 2 else 'here'} and more {long if i % 10 < 2 else ''}", i % 2) for i in range(120)]
    table = spark.createDataFrame([*rows, *rows[:3]], "doc_id bigint, text string, label int")
    model = toxicity.fit(table, table.select("doc_id", "label").distinct())
    assert f"={insult}" in model.weights and f"={long}" not in model.weights
    got = toxicity.score(table, model).collect()
    assert len(got) == 123 and all((r.score >= 0.5) == bool(r.doc_id % 2) for r in got)
    span, text = next(r.spans[0] for r in got if r.doc_id == 1), rows[1][1]
    assert text[span.begin : span.end] == insult
    assert toxicity.score(table.limit(0), toxicity.fit(table.limit(0), table.select("doc_id", "label").limit(0))).isEmpty()
