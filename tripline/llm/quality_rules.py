"""Quality rules as weak supervision: rules vote, and their accuracies are estimated from the votes alone."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.shared import SPACE, cut, let, stored

#: Words of a window whose repetition within a text counts as repeated text.
WINDOW = 8
#: Shortest text, and largest percentage of repeated words, that can pass.
MIN_WORDS = 20
MAX_REPEATED = 30


class Rule(NamedTuple):
    """Votes good up to `good`, bad from `bad` on, and abstains between the two."""

    name: str
    good: float
    bad: float


#: Each rule judges a share, named as in `_shares`.
RULES = (
    Rule("symbols_per_word", 0.05, 0.3),
    Rule("other_characters", 0.08, 0.2),
    Rule("exclamations_per_word", 0.05, 0.3),
    Rule("capital_letters", 0.2, 0.6),
    Rule("repeated_words", 0.05, 0.3),
    Rule("repeated_vocabulary", 0.6, 0.85),
    Rule("repeated_lines", 0.05, 0.3),
)

_ROUNDS = 50


def measures(text: Column) -> Column:
    """A struct of counts over one whole text; NULL counts as empty.

    n_words; word_chars, the characters in words; n_symbols, of `#*$%&|<>`;
    n_dup_lines, lines with a word that equal an earlier one;
    n_repeat_words, words inside an 8-word window that occurs again in the
    text, first occurrence included; and the counts that only rules use.
    """
    text = F.coalesce(text, F.lit(""))
    without = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))

    def count(words: Column, hashes: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            (F.length(text) - without(r"[#*$%&|<>]+")).cast("bigint").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
            _repeated(hashes).cast("bigint").alias("n_repeat_words"),
            F.size(F.array_distinct(hashes)).alias("n_distinct"),
            (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).alias("n_exclamations"),
            without(r"[^\p{Lu}]+").alias("n_capitals"),
            without(r"[^\p{L}]+").alias("n_letters"),
            F.size(lines).alias("n_lines"),
        )

    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    hashes = lambda w: F.transform(w, lambda x: F.xxhash64(x))
    return let(words, lambda w: let(lines, lambda x: let(hashes(w), lambda h: count(w, h, x))))


def _repeated(hashes: Column) -> Column:
    """How many words lie in windows that occur more than once, from the words' hashes."""

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(
            ordered,
            lambda o: F.filter(o, lambda x, k: (x.h == F.get(o, k - 1).h) | (x.h == F.get(o, k + 1).h)),
        )
        return F.aggregate(
            F.sort_array(F.transform(again, lambda x: x.i)),
            F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda a, i: F.struct((a.n + F.least(F.lit(WINDOW), i - a.last)).alias("n"), i.alias("last")),
            lambda a: a.n,
        )

    def paired(step: int):
        return lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step)))

    # Pairs of hashes, then pairs of pairs, until each entry covers a window; those that run over the end go.
    windows, width = hashes, 1
    while width < WINDOW:
        windows = let(windows, paired(width))
        width *= 2
    whole = F.slice(windows, 1, F.greatest(F.size(hashes) - WINDOW + 1, F.lit(0)))
    return let(whole, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def base_failed(m: Column) -> Column:
    """True for texts of under 20 words or with over 30 % repeated words, whatever the rules say."""
    return (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEATED * m.n_words)


def _shares(m: Column) -> dict[str, Column]:
    words, letters = F.greatest(m.n_words, F.lit(1)), F.greatest(m.n_letters, F.lit(1))
    return {
        "symbols_per_word": m.n_symbols / words,
        "other_characters": 1 - m.n_letters / F.greatest(m.word_chars, F.lit(1)),
        "exclamations_per_word": m.n_exclamations / words,
        "capital_letters": m.n_capitals / letters,
        "repeated_words": m.n_repeat_words / words,
        "repeated_vocabulary": 1 - m.n_distinct / words,
        "repeated_lines": m.n_dup_lines / F.greatest(m.n_lines, F.lit(1)),
    }


def _votes(m: Column) -> list[Column]:
    """Per rule 1 for good, 0 for bad, 2 for an abstention."""
    shares = _shares(m)
    return [F.when(shares[r.name] >= r.bad, 0).when(shares[r.name] <= r.good, 1).otherwise(2) for r in RULES]


class Model(NamedTuple):
    """Shares of the classes, and for each class and rule the chance that a vote is bad.

    The first class holds good texts. Each other one holds texts with the
    fault that the rule at its place looks for, since faults seldom come
    together and other rules rightly find nothing wrong with such a text.
    """

    shares: list[float]
    bad: list[list[float]]


#: What is believed before any votes are seen, and how many texts that belief weighs.
_START = Model(
    [0.8, *[0.2 / len(RULES)] * len(RULES)],
    [[0.01] * len(RULES)] + [[0.95 if i == j else 0.1 for i in range(len(RULES))] for j in range(len(RULES))],
)
_WEIGHT = 10


def fit(measured: Column, docs: DataFrame) -> Model:
    """Estimate how far each rule can be trusted, by expectation-maximisation over all `docs`.

    `measured` gives a row's `measures`. Texts only enter as counts of vote
    patterns, at most 3 to the power of the number of rules, however many
    texts there are. No labels are used.
    """
    pattern = let(measured, lambda m: F.concat_ws("", *_votes(m)))
    rows = docs.select(pattern.alias("votes")).groupBy("votes").count().collect()
    return estimate({tuple(map(int, votes)): n for votes, n in rows})


def estimate(patterns: dict[tuple[int, ...], int]) -> Model:
    """The model that best explains the counted vote patterns, from a start that trusts every rule.

    An abstention says nothing about a text.
    """
    model = _START
    for _ in range(_ROUNDS):
        totals = [_WEIGHT * share for share in _START.shares]
        cast = [[[_WEIGHT * p, _WEIGHT * (1 - p)] for p in bad] for bad in _START.bad]
        for votes, n in patterns.items():
            fits = [
                share * math.prod((p, 1 - p, 1.0)[v] for v, p in zip(votes, bad)) for share, bad in zip(*model)
            ]
            for k, fit_of_class in enumerate(fits):
                part = n * fit_of_class / sum(fits)
                totals[k] += part
                for v, counts in zip(votes, cast[k]):
                    if v < 2:
                        counts[v] += part
        model = Model([t / sum(totals) for t in totals], [[b / (b + g) for b, g in kind] for kind in cast])
    return model


def posterior(m: Column, model: Model) -> Column:
    """The chance that a text with measures `m` is good, given every rule's vote."""
    votes, against = _votes(m), F.lit(0.0)
    for share, bad in list(zip(*model))[1:]:
        odds = F.lit(math.log(share / model.shares[0]))
        for vote, here, good in zip(votes, bad, model.bad[0]):
            odds = odds + F.when(vote == 0, math.log(here / good)).when(
                vote == 1, math.log((1 - here) / (1 - good))
            ).otherwise(0.0)
        against = against + F.exp(odds)
    return 1 / (1 + against)


def judge(docs: DataFrame) -> DataFrame:
    """(doc_id, counts, base_failed, quality, kept) for every document of `docs` (doc_id, text).

    quality is the posterior probability that the text is good; a text is
    kept if that is at least one half and the text did not fail outright.
    Repeated rows each get their result; an empty table gives none.
    """
    measured = cut(docs.select("doc_id", measures(F.col("text")).alias("m")))
    m = F.col("m")
    quality = posterior(m, fit(m, measured))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return measured.select(
        "doc_id",
        *(m[c].alias(c) for c in counts),
        base_failed(m).alias("base_failed"),
        quality.alias("quality"),
        (~base_failed(m) & (quality >= 0.5)).alias("kept"),
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that `judge` keeps, with all their columns."""
    measured, m = stored(docs.select(F.struct("*").alias("row"), measures(F.col("text")).alias("m"))), F.col("m")
    return measured.where(~base_failed(m) & (posterior(m, fit(m, measured)) >= 0.5)).select("row.*")
