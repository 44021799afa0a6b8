"""Spelling variants: words one letter apart, found along a trie kept as a table, grouped under their usual forms."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.shared import stored

#: What words are made of: unaccented letters and the Latin-1 range from À to ÿ.
LETTERS = "A-Za-zÀ-ÿ"
#: Words longer than this don't enter the trie, where they would take space by the square of their length.
LONG = 100
_MANY = 500_000  # words that a task counts before it passes them on
_PRIME, _BASE = (1 << 61) - 1, 1_000_003
_END = "."


def count_words(docs: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """(word, n): the longest runs of letters in `docs` (text), A to Z lower-cased, and how often they occur.

    Only words of at least `least_length` code points that occur at least
    `least_count` times are kept. NULL texts have no words.
    """
    word = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(word.findall(text.lower().decode()))
                if len(counts) > _MANY:
                    yield table()
                    counts.clear()
        yield table()

    texts = docs.where("text IS NOT NULL").select(F.col("text").cast("binary"))
    parts = texts.mapInArrow(run, "word string, n bigint")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _rest(text: Column, taken: int) -> Column:
    return F.substr(text, F.lit(taken + 1))


def _met(rest: Column, edge: str = "e") -> tuple[Column, Column]:
    """Whether `rest` surely follows an edge, and whether it may: from the least and greatest hash of what does, and 64 bits."""
    h = F.xxhash64(rest)
    least, greatest = F.col(f"{edge}.least"), F.col(f"{edge}.greatest")
    sure = (h == least) | (h == greatest)
    return sure, sure | ((h > least) & (h < greatest) & (F.col(f"{edge}.bits").bitwiseAND(_bit(h)) != 0))


def _bit(h: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(h, F.lit(64)).cast("int"))


def near_pairs(words: DataFrame) -> DataFrame:
    """(a, b): each two of the distinct `words` (word) that one inserted, deleted or replaced code point turns into each other, once.

    Words, forwards and backwards, form a trie whose edges are rows (node,
    letter). Each word walks it: states (word, node, what is left of the
    word) stand first at every node of its second half, without an edit. A
    join with the edges lets a state replace its next letter or leave it
    out, then joins follow what is left, level by level, until a word ends.
    An edit in the first half of a word is one in the second half of the
    word read backwards, so the crowded nodes near the root are never
    branched from. Edges tell by hashes which rests follow them, so that
    most states that lead nowhere end at once. Words over LONG letters are
    matched by hashes of what is left without each letter.
    """
    short = words.where(F.length("word") <= LONG)
    length, half = F.length("word"), F.floor(F.length("word") / 2).cast("int")
    ways = F.array(
        F.struct(F.concat(F.lit(">"), "word", F.lit(_END)).alias("text"), (half + 1).alias("start")),
        F.struct(F.concat(F.lit("<"), F.reverse("word"), F.lit(_END)).alias("text"), (length - half + 1).alias("start")),
    )
    spelled = short.select(F.inline(ways))
    at = spelled.select("text", F.explode(F.sequence("start", F.length("text") - 1)).alias("at"))
    states = at.select(
        F.substr("text", F.lit(1), "at").alias("node"),
        F.substr("text", F.col("at") + 1, F.lit(1)).alias("letter"),
        F.substr("text", F.col("at") + 2).alias("rest"),
    )
    h = F.xxhash64("rest")
    edges = stored(
        states.groupBy("node", "letter").agg(F.min(h).alias("least"), F.max(h).alias("greatest"), F.bit_or(_bit(h)).alias("bits"))
    )

    letter, rest, edge = F.col("s.letter"), F.col("s.rest"), F.col("e.letter")
    follow = F.substr(rest, F.lit(1), F.lit(1))
    edits = [
        ((edge > _END) & (edge < letter), rest),
        ((edge == follow) & (edge != letter), _rest(rest, 1)),
    ]
    made = F.array_compact(
        F.array(*(F.when(fits & _met(left)[1], F.struct(left.alias("rest"), _met(left)[0].alias("found"))) for fits, left in edits))
    )
    frontier = stored(
        states.alias("s").join(edges.alias("e"), "node").where((edge != letter) & (F.size(made) > 0))
        .select(F.concat("node", letter, rest).alias("text"), F.concat("node", edge).alias("node"), F.inline(made))
    )
    levels = [frontier]
    while not (going := frontier.where("NOT found")).isEmpty():
        sure, maybe = _met(_rest(F.col("s.rest"), 1))
        step = going.withColumn("letter", F.substr("rest", F.lit(1), F.lit(1))).alias("s").join(edges.alias("e"), ["node", "letter"])
        frontier = stored(
            step.where(maybe).select("text", F.concat("node", "letter").alias("node"), _rest(F.col("s.rest"), 1).alias("rest"), sure.alias("found"))
        )
        levels.append(frontier)

    ended = reduce(DataFrame.unionByName, levels).where("found")
    plain = lambda text: F.when(F.startswith(text, F.lit(">")), F.substr(text, F.lit(2), F.length(text) - 2)).otherwise(
        F.reverse(F.substr(text, F.lit(2), F.length(text) - 2))
    )
    pairs = ended.select(plain(F.col("text")).alias("a"), plain(F.concat("node", "rest")).alias("b"))
    long = words.where(F.length("word") >= LONG)
    return (pairs if long.isEmpty() else pairs.unionByName(_long_pairs(long))).distinct()


def _long_pairs(words: DataFrame) -> DataFrame:
    """(a, b) as in `near_pairs`, from one row per letter that holds a hash of the word without it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word in batch.column(0).to_pylist():
                heads, powers = [0], [1]
                for letter in word:
                    heads.append((heads[-1] * _BASE + ord(letter)) % _PRIME)
                    powers.append(powers[-1] * _BASE % _PRIME)
                n, whole = len(word), heads[-1]
                left = [(whole + (heads[i] - heads[i + 1]) * powers[n - 1 - i]) % _PRIME for i in range(n)]
                columns = [[whole] * n, list(range(n)), left, [word] + [None] * (n - 1)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "place", "left", "word"])

    without = stored(words.select("word").mapInArrow(run, "id bigint, place bigint, left bigint, word string"))
    names = without.where("place = 0")
    one = without.select(F.col("id").alias("a"), "place", "left")
    replaced = one.join(without.select(F.col("id").alias("b"), "place", "left"), ["place", "left"]).where("a < b")
    deleted = one.join(names.select(F.col("id").alias("b")), F.col("left") == F.col("b"))
    pairs = replaced.select("a", "b").unionByName(deleted.select("a", "b")).distinct()
    for end in "ab":
        pairs = pairs.join(names.select(F.col("id").alias(end), F.col("word").alias(f"{end}_word")), end)
    return pairs.select(F.col("a_word").alias("a"), F.col("b_word").alias("b"))


def group(words: DataFrame, ratio: int = 10) -> DataFrame:
    """(word, n, form, root, n_near, form_n) for every row of `words` (word, n), whose words are distinct and of letters alone.

    n_near counts the words one code point away. A word's form is the most
    frequent of them (of equals, the first in code-point order), if it is at
    least `ratio` times as frequent as the word; else NULL. root is where
    forms lead from the word, the word itself if it has none. Every form is
    more frequent than the word before it, so that few steps reach the last.
    An empty table gives an empty one.
    """
    words = stored(words.select("word", "n"))
    pairs = stored(near_pairs(words))
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = (
        both.join(words.select(F.col("word").alias("b"), "n"), "b")
        .groupBy(F.col("a").alias("word"))
        .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("n"), "b")).alias("best"))
    )
    usual = F.when(-F.col("best.n") >= ratio * F.col("n"), F.struct(F.col("best.b").alias("form"), (-F.col("best.n")).alias("n")))
    found = stored(
        words.join(near, "word", "left").select(
            "word", "n", usual.alias("to"), F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near")
        )
    )
    forms = found.where("to IS NOT NULL").select("word", F.col("to.form").alias("root"))
    roots, onward = forms, forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
    while not roots.join(onward, "root", "left_semi").isEmpty():
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "n", F.col("to.form").alias("form"), F.coalesce("root", "word").alias("root"), "n_near", F.col("to.n").alias("form_n")
    )
