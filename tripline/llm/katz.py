"""Katz backoff language model over words, kept as tables of n-grams in packed parts."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from statistics import linear_regression
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tripline.llm.shared import cut, shared_folder, stored
from tripline.llm.word_arrays import (
    by_key, find, hashed_words, joined, mix, packed, packed_keys, parted, summed, unpacked, unpacked_keys,
)

#: Words in the longest n-grams.
ORDER = 3
#: Counts up to this one are discounted.
TRUSTED = 5
#: Bytes of text that are split into words at once.
CHUNK = 12_000_000
#: Tokens of the training texts in one part of the model, about.
PART = 1_000_000

#: Scoring takes the model in so many turns, so that only a share of the tokens is on its way to it at once.
TURNS = 3

#: Numbers for words that training never saw, and for what stands before a text.
UNKNOWN, START = 0xFFFFFFFE, 0xFFFFFFFF
#: Stands for the end of a text among the hashes of words.
END = np.uint64(0)


def discounts(counted: DataFrame) -> list[float]:
    """Katz's Good-Turing factors for the counts 1 to TRUSTED of `counted` (c).

    Where `counted` has a column n, a row stands for so many.
    How many rows have a count r is smoothed first, by a line through the
    logarithms over all r, as in Simple Good-Turing: one uneven number would
    else give factors above 1. Only where no line falls steeply enough, as
    in a few sentences, is a count r multiplied by r / (r + 1) instead.
    """
    rows = F.sum("n") if "n" in counted.columns else F.count("*")
    n = sorted(counted.groupBy("c").agg(rows).collect())
    r = [c for c, _ in n]
    if len(n) > 1:
        # Large counts are sparse: each number is spread over the gap around its count.
        gaps = [(after - before) / 2 for before, after in zip([0, *r], [*r[1:], 2 * r[-1] - r[-2]])]
        slope = linear_regression([math.log(c) for c in r], [math.log(m / gap) for (_, m), gap in zip(n, gaps)]).slope
        if slope < -1:
            over = (TRUSTED + 1) ** (slope + 1)
            return [((1 + 1 / c) ** (slope + 1) - over) / (1 - over) for c in range(1, TRUSTED + 1)]
    return [c / (c + 1) for c in range(1, TRUSTED + 1)]


class Model(NamedTuple):
    """A stored model: its folder, and what holds for the whole of it.

    Words are numbered by falling count: `numbers` has how many words have
    each of `counts`. The folder has the table `words` (hashes and numbers),
    the table `grams` with the n-grams of each part as a tree of contexts,
    and `pairs` (b, w, c) for the words b whose followers fill several parts.
    `factors` has the discounts for n-grams of every length.
    """

    folder: str
    order: int
    tokens: int
    words: int
    part: int
    slices: int
    unseen: float
    counts: list[int]
    numbers: list[int]
    factors: list[list[float]]

    @property
    def parts(self) -> int:
        return self.tokens // self.part + 1

    @property
    def spread(self) -> np.ndarray:
        """How many parts the followers of each of the most frequent words fill, where that is more than one."""
        often = [(c, n) for c, n in zip(self.counts, self.numbers) if c > self.part]
        return np.array([c // self.part + 1 for c, n in often for _ in range(n)], np.uint64)

    def of_count(self, words: np.ndarray, values: np.ndarray) -> np.ndarray:
        """For every word the one of `values` that belongs to its count; the last is for words never seen."""
        return values[np.searchsorted(np.cumsum(self.numbers, dtype=np.uint32), words, "right")]

    def chances(self) -> np.ndarray:
        """Chances without a context, by count; the last is that of words never seen."""
        c = np.array(self.counts, np.int64)
        mass = _kept(c, self.factors[0]) / max(self.tokens, 1)
        whole = 1.0 if self.unseen != 1 / (self.tokens + 1) else self.tokens / (self.tokens + 1)
        return np.append(whole * mass, self.unseen)

    def place(self, words: np.ndarray, before: list[np.ndarray]) -> np.ndarray:
        """The part for every token: by the word before it, and for the most frequent of these by one more word."""
        spread, last = self.spread, before[0]
        more = mix((before[1] if len(before) > 1 else words).astype(np.uint64))
        share = np.where(last == UNKNOWN, more >> np.uint64(33), np.uint64(0))
        often = last < len(spread)
        share[often] = more[often] % spread[last[often]]
        return mix(joined(share, last)) % np.uint64(self.parts)


SCHEMA = "folder string, order int, tokens bigint, words bigint, part bigint, slices bigint, unseen double, " \
    "counts array<bigint>, numbers array<bigint>, factors array<array<double>>"


def load(spark: SparkSession, folder: str) -> Model:
    """The model that `fit` stored in `folder`."""
    return Model(*spark.read.parquet(f"{folder}/totals").select(*Model._fields).first())._replace(folder=folder)


def _kept(count: np.ndarray, factors: list[float]) -> np.ndarray:
    """Counts after their discount."""
    return count * np.array([1.0, *factors, 1.0])[np.minimum(count, TRUSTED + 1)]


@contextmanager
def _tidy(spark: SparkSession) -> Iterator[None]:
    """Spark deletes the shuffle files of every finished step, so that only those of one step take space."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def _mapped(rows: DataFrame, make: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], schema: StructType | str) -> DataFrame:
    """`rows` through `make`, which yields tuples for `schema`."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        for row in make(batches):
            yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, arrow)], schema=arrow)

    return rows.mapInArrow(run, schema)


def _together(rows: DataFrame, key: str) -> DataFrame:
    """Rows of equal `key` one after the other, those of the smallest kind first."""
    return rows.repartition(key).sortWithinPartitions(key, "kind")


def _chunks(docs: DataFrame) -> DataFrame:
    """`docs` (doc_id, text) as chunks of many texts: their sizes in tokens, distinct words with counts, and tokens.

    Every text, NULL and empty ones too, ends with an end token.
    """
    schema = StructType.fromDDL("chunk bigint, distinct bigint, sizes binary, words binary, counts binary, tokens binary")
    schema = schema.add("ids", ArrayType(docs.schema["doc_id"].dataType))

    def make(batches):
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch.column(1).to_pylist()
            ends = np.cumsum([len(text) for text in texts]) // CHUNK
            cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
            for start, end in zip(cuts, cuts[1:]):
                if start < end:
                    hashes, sizes = hashed_words(texts[start:end])
                    hashes = np.insert(hashes, np.cumsum(sizes), END)
                    words, tokens, counts = np.unique(hashes, return_inverse=True, return_counts=True)
                    sizes, counts, tokens = (packed(x.astype(np.uint32)) for x in (sizes + 1, counts, tokens))
                    yield chunk, len(words), sizes, packed(words), counts, tokens, batch.column(0)[start:end].to_pylist()
                    chunk += 1

    return _mapped(docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b""))), make, schema)


def _sliced(chunks: DataFrame, slices: int) -> DataFrame:
    """(part, kind, chunk, words, counts): the distinct words of every chunk by ranges of their hashes."""

    def make(batches):
        for batch in batches:
            for row in batch.to_pylist():
                words, counts = unpacked(row["words"], 1, np.uint64)[0], unpacked(row["counts"])[0]
                part = (words >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)
                cuts = np.searchsorted(part, np.arange(slices + 1))
                for k in np.flatnonzero(np.diff(cuts)).tolist():
                    own = slice(cuts[k], cuts[k + 1])
                    yield k, 1, row["chunk"], packed(words[own]), packed(counts[own])

    return _mapped(chunks.select("chunk", "words", "counts"), make, "part bigint, kind int, chunk bigint, words binary, counts binary")


def _numbered(chunks: DataFrame, model: Model) -> DataFrame:
    """`chunks` as (chunk, ids, sizes, words), with the model's numbers for all words."""
    known = chunks.sparkSession.read.schema("part bigint, words binary, numbers binary").parquet(f"{model.folder}/words")
    known = known.select("part", F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("chunk"), "words", F.col("numbers").alias("counts"))

    def make(batches):
        for part, rows in by_key(batches, "part"):
            words, numbers = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
            for row in rows:
                own = unpacked(row["words"], 1, np.uint64)[0]
                if row["kind"] == 0:
                    words, numbers = own, np.append(unpacked(row["counts"])[0], np.uint32(UNKNOWN))
                else:
                    at, there = find(words, own)
                    yield row["chunk"], part, packed(numbers[np.where(there, at, -1)] if len(words) else np.full(len(own), UNKNOWN, np.uint32))

    found = _mapped(_together(known.unionByName(_sliced(chunks, model.slices)), "part"), make, "chunk bigint, part bigint, found binary")
    found = found.groupBy("chunk").agg(F.array_sort(F.collect_list(F.struct("part", "found")))["found"].alias("found"))
    rows = chunks.select("chunk", "ids", "sizes", "tokens").join(found, "chunk")

    def translate(batches):
        for batch in batches:
            for row in batch.to_pylist():
                numbers = np.concatenate([unpacked(x)[0] for x in row["found"]])
                yield row["chunk"], row["ids"], row["sizes"], packed(numbers[unpacked(row["tokens"])[0]])

    schema = StructType.fromDDL("chunk bigint").add(chunks.schema["ids"])
    return _mapped(rows, translate, schema.add("sizes", "binary").add("words", "binary"))


def _tokens(row: dict, order: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Sizes of a chunk's texts, the numbers of their tokens, and the `order` - 1 words before each, the nearest first."""
    sizes, words = unpacked(row["sizes"])[0].astype(np.int64), unpacked(row["words"])[0]
    firsts, before = np.cumsum(sizes) - sizes, []
    for k in range(1, order):
        shifted = np.full(len(words), START, np.uint32)
        shifted[k:] = words[:-k]
        for i in range(k):
            shifted[firsts[sizes > i] + i] = START
        before.append(shifted)
    return sizes, words, before


def _by_part(
    model: Model, words: np.ndarray, before: list[np.ndarray], *more: np.ndarray, turn: int = 0, turns: int = 1
) -> Iterator[tuple[int, bytes]]:
    """Tokens, packed for each part of the model that has its turn."""
    part = model.place(words, before)
    if turns > 1:
        own = np.flatnonzero(part % np.uint64(turns) == turn)
        part, words, before, more = part[own], words[own], [x[own] for x in before], [x[own] for x in more]
    keys = joined(part, before[0])
    order = np.argsort(keys)
    cuts = np.searchsorted(keys[order] >> np.uint64(32), np.arange(model.parts + 1))
    columns = [x[order] for x in (*before, words, *more)]
    for k in np.flatnonzero(np.diff(cuts)).tolist():
        yield k, packed(*(x[cuts[k] : cuts[k + 1]] for x in columns))


def _levels(contexts: list[np.ndarray], grams: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Keys (context, word) and counts of the n-grams of two words, three words and so on."""
    context, word = parted(grams)
    levels = [(grams, counts)]
    for table in contexts[:0:-1]:
        context = parted(table)[0][context]
        levels.append(summed(joined(context, word), counts))
    return levels[::-1]


def fit(docs: DataFrame, order: int = ORDER, folder: str | None = None, part: int = PART) -> Model:
    """Learn from all `docs` (text) and store the model in a new `folder`, by default one in the shared folder.

    An n-gram's chance is its discounted share of its context's n-grams.
    What discounts leave goes to words not seen after the context, in
    proportion to their chances after the context without its first word:
    backoff weights make the chances after every context sum to one. Where
    nothing was discounted, one extra n-gram is set aside for them. All
    words never seen share the chance that the discounts of words leave.
    Without documents, every word is such a word.

    The model has a part for every `part` tokens. A part holds whatever
    follows some words; a word before more tokens than that has several.
    """
    spark = docs.sparkSession
    folder = folder or f"{shared_folder(spark)}/language-model-{uuid.uuid4()}"
    with _tidy(spark):
        chunks = _chunks(docs.select(F.lit(None).cast("int").alias("doc_id"), "text")).persist(StorageLevel.DISK_ONLY)
        slices = (chunks.agg(F.sum("distinct")).first()[0] or 0) // part + 1
        model = _fit_words(chunks, Model(folder, order, 0, 0, part, slices, 1.0, [], [], []))
        if order > 1:
            model = _fit_grams(chunks, model)
        chunks.unpersist()
        spark.createDataFrame([model], SCHEMA).coalesce(1).write.parquet(f"{folder}/totals")
    return model


def _fit_words(chunks: DataFrame, model: Model) -> Model:
    """Store the numbers of all words."""

    def count(batches):
        for part, rows in by_key(batches, "part"):
            own = [(unpacked(row["words"], 1, np.uint64)[0], unpacked(row["counts"])[0]) for row in rows]
            words, counts = summed(*map(np.concatenate, zip(*own)))
            c, n = np.unique(counts, return_counts=True)
            yield part, packed(words), packed(counts.astype(np.uint32)), c, n

    counted = _together(_sliced(chunks, model.slices), "part")
    counted = _mapped(counted, count, "part bigint, words binary, counts binary, c array<bigint>, n array<bigint>").persist(StorageLevel.DISK_ONLY)
    rows = counted.select("part", F.inline(F.arrays_zip("c", "n"))).toPandas().sort_values(["c", "part"], ascending=[False, True])
    factors = discounts(counted.select(F.inline(F.arrays_zip("c", "n"))))
    rows["first"] = rows["n"].cumsum() - rows["n"]
    firsts = {part: own["first"].to_numpy() for part, own in rows.groupby("part")}

    def number(batches):
        for batch in batches:
            for row in batch.to_pylist():
                counts = unpacked(row["counts"])[0].astype(np.int64)
                order = np.argsort(-counts, kind="stable")
                starts = np.flatnonzero(np.diff(counts[order], prepend=-1))
                sizes = np.diff(starts, append=len(order))
                numbers = np.zeros(len(order), np.uint32)
                numbers[order] = np.arange(len(order)) + np.repeat(firsts[row["part"]] - starts, sizes)
                yield row["part"], row["words"], packed(numbers)

    _mapped(counted.drop("c", "n"), number, "part bigint, words binary, numbers binary").write.parquet(f"{model.folder}/words")
    counted.unpersist()
    sizes = rows.groupby("c")["n"].sum().sort_index(ascending=False)
    c, n = sizes.index.to_numpy(np.int64), sizes.to_numpy(np.int64)
    total = int((c * n).sum())
    left = 1 - float((_kept(c, factors) * n).sum()) / max(total, 1)
    return model._replace(
        tokens=total, words=int(n.sum()), unseen=left if left > 1e-12 else 1 / (total + 1), counts=c.tolist(), numbers=n.tolist(),
        factors=[factors],
    )


def _fit_grams(chunks: DataFrame, model: Model) -> Model:
    """Store the n-grams of all parts."""
    order, often = model.order, len(model.spread)

    def deal(batches):
        for batch in batches:
            for row in batch.to_pylist():
                _, words, before = _tokens(row, order)
                for part, data in _by_part(model, words, before):
                    yield part, 0, data

    def count(batches):
        for part, rows in by_key(batches, "part"):
            *before, words = np.concatenate([unpacked(row["data"], order) for row in rows], axis=1)
            context, contexts = np.zeros(len(words), np.int64), []
            for word in before:
                table, context = np.unique(joined(context, word), return_inverse=True)
                contexts.append(table)
            keys = joined(context, words)
            del before, word, words, context
            keys.sort()
            starts = np.flatnonzero(np.diff(keys, prepend=keys[0] + np.uint64(1)))
            grams, counts = keys[starts], np.diff(starts, append=len(keys))
            seen = []
            for k, (own, c) in enumerate(_levels(contexts, grams, counts)):
                if k == 0:
                    c = c[parted(contexts[0])[1][parted(own)[0]] >= often]
                seen += [{"k": k + 2, "c": c, "n": n} for c, n in zip(*(x.tolist() for x in np.unique(c, return_counts=True)))]
            yield part, [packed_keys(x) for x in contexts], packed_keys(grams, counts), seen

    def pairs(batches):
        for batch in batches:
            for row in batch.to_pylist():
                contexts, (grams, counts) = [unpacked_keys(x)[0] for x in row["contexts"]], unpacked_keys(row["grams"], 1)
                keys, c = _levels(contexts, grams, counts)[0]
                context, word = parted(keys)
                last = parted(contexts[0])[1][context]
                own = last < often
                yield pa.RecordBatch.from_arrays([pa.array(x[own].astype(np.int64)) for x in (last, word, c)], names=["b", "w", "c"])

    spark = chunks.sparkSession
    dealt = _together(_mapped(_numbered(chunks, model), deal, "part bigint, kind int, data binary"), "part")
    schema = "part bigint, contexts array<binary>, grams binary, seen array<struct<k: int, c: bigint, n: bigint>>"
    _mapped(dealt, count, schema).write.parquet(f"{model.folder}/grams")
    grams = spark.read.schema(schema).parquet(f"{model.folder}/grams")
    seen = grams.select(F.inline("seen"))
    if often:
        shared = grams.select("contexts", "grams").mapInArrow(pairs, "b bigint, w bigint, c bigint")
        shared.groupBy("b", "w").agg(F.sum("c").alias("c")).sortWithinPartitions("b", "w").write.parquet(f"{model.folder}/pairs")
        shared = spark.read.schema("b bigint, w bigint, c bigint").parquet(f"{model.folder}/pairs")
        seen = seen.unionByName(shared.groupBy("c").agg(F.count("*").alias("n")).select(F.lit(2).alias("k"), "c", "n"))
    return model._replace(factors=[*model.factors, *(discounts(seen.where(F.col("k") == k).select("c", "n")) for k in range(2, order + 1))])


class _Part:
    """Chances and backoff weights of one part of a model."""

    def __init__(self, model: Model, row: dict | None, pairs: list[np.ndarray]):
        self.model, self.levels = model, []
        contexts, grams, counts = [np.zeros(0, np.uint64)] * (model.order - 1), np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        if row:
            contexts, (grams, counts) = [unpacked_keys(x)[0] for x in row["data"][:-1]], unpacked_keys(row["data"][-1], 1)
        if pairs:
            b, w, c = np.concatenate(pairs, axis=1)
            firsts = np.union1d(contexts[0], b.astype(np.uint64))
            moved = np.searchsorted(firsts, contexts[0])
            contexts[0], below = firsts, contexts[1] if model.order > 2 else grams
            context, word = parted(below)
            below = joined(moved[context], word)
            contexts[1:2], grams = ([below], grams) if model.order > 2 else ([], below)
        chances, lower_keys, lower = model.chances(), None, None
        for k, (keys, c_k) in enumerate(_levels(contexts, grams, counts)):
            if k == 0 and pairs:
                own = parted(contexts[0])[1][parted(keys)[0]] >= len(model.spread)
                keys = np.append(keys[own], joined(np.searchsorted(firsts, b.astype(np.uint64)), w))
                keys, at = np.unique(keys, return_index=True)
                c_k = np.append(c_k[own], c)[at]
            context, word = parted(keys)
            if k == 0:
                below = model.of_count(word, chances)
            else:
                below = lower[find(lower_keys, joined(parted(contexts[k])[0][context], word))[0]]
            kept, n = _kept(c_k.astype(np.int64), model.factors[k + 1]), len(contexts[k])
            all_, kept_, known = (np.bincount(context, x, n) for x in (c_k, kept, below))
            whole = np.where(all_ - kept_ > 1e-9, all_, all_ + 1)
            backoff = (whole - kept_) / whole / np.maximum(1 - known, 1e-15)
            lower_keys, lower = keys, kept / whole[context]
            self.levels.append((contexts[k], np.log10(backoff), keys, np.log10(lower)))
        self.own = np.log10(chances)

    def score(self, words: np.ndarray, before: list[np.ndarray]) -> np.ndarray:
        """The log10 chance of every token: of the longest n-gram seen, times the weights of the longer contexts seen."""
        chance = self.model.of_count(words, self.own)
        context, there = np.zeros(len(words), np.int64), np.ones(len(words), bool)
        for word, (contexts, backoff, grams, log_p) in zip(before, self.levels):
            context, found = find(contexts, joined(context, word))
            there &= found
            if there.any():
                at, seen = find(grams, joined(context, words))
                chance = np.where(there, np.where(seen, log_p[at], chance + backoff[context]), chance)
        return chance


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) for every document of `docs` (doc_id, text).

    score is the log10 chance of the whole text. A token's chance is that of
    the longest stored n-gram that ends with it, times the backoff weights
    of the longer contexts that it was never seen after. base_score does
    without contexts and adds one to every count. n_known counts the tokens
    seen in training. Rows with the same doc_id are taken as one document.
    Other columns of `docs` may have any names.
    """
    spark, order = docs.sparkSession, model.order
    kind = docs.schema["doc_id"].dataType
    schema = StructType.fromDDL("part bigint, kind int, chunk bigint, data array<binary>").add("ids", ArrayType(kind))

    turns = min(TURNS, model.parts)

    def deal(batches, turn):
        counts = np.array([*model.counts, 0], np.float64)
        base = np.log10(counts + 1) - math.log10(model.tokens + model.words + 1)
        own = np.log10(model.chances()) if order == 1 else np.zeros(len(counts))
        for batch in batches:
            for row in batch.to_pylist():
                sizes, words, before = _tokens(row, order)
                firsts = np.cumsum(sizes) - sizes
                sums = np.zeros((4, len(sizes)))
                if turn == 0:
                    sums[0] = sizes
                    for k, x in enumerate(((counts > 0).astype(np.float64), base, own), 1):
                        sums[k] = np.add.reduceat(model.of_count(words, x), firsts)
                yield -1 - row["chunk"], 0, row["chunk"], [packed(*sums)], row["ids"]
                if before:
                    text = np.repeat(np.arange(len(sizes), dtype=np.uint32), sizes)
                    for part, data in _by_part(model, words, before, text, turn=turn, turns=turns):
                        yield part, 2, row["chunk"], [data], None

    def judge(batches):
        for part, rows in by_key(batches, "part"):
            grams, pairs, own = None, [], None
            for row in rows:
                if part < 0:
                    yield row["chunk"], 0, row["data"][0], row["ids"]
                elif row["kind"] == 0:
                    grams = row
                elif row["kind"] == 1:
                    pairs.append(unpacked(row["data"][0], 3))
                else:
                    own = own or _Part(model, grams, pairs)
                    *before, words, text = unpacked(row["data"][0], order + 1)
                    sums = np.bincount(text, own.score(words, before))
                    texts = np.flatnonzero(sums)
                    yield row["chunk"], 1, packed(texts.astype(np.float64), sums[texts]), None

    def gather(batches):
        for _, rows in by_key(batches, "chunk"):
            first = next(rows)
            sizes, known, base, sums = unpacked(first["data"], 4, np.float64)
            for row in rows:
                texts, more = unpacked(row["data"], 2, np.float64)
                sums[texts.astype(np.int64)] += more
            yield first["ids"], sizes.astype(np.int64), known.astype(np.int64), base, sums

    def share(batches):
        spread = model.spread
        for batch in batches:
            b, w, c = (x.to_numpy().astype(np.uint32) for x in batch.columns)
            targets = {}
            for word in np.unique(b).tolist():
                shares = np.arange(spread[word], dtype=np.uint64)
                for part in np.unique(mix(joined(shares, np.full(len(shares), word))) % np.uint64(model.parts)).tolist():
                    targets.setdefault(part, []).append(word)
            for part, words in targets.items():
                own = np.isin(b, words)
                yield part, 1, None, [packed(b[own], w[own], c[own])], None

    lists = StructType.fromDDL("n_tokens array<bigint>, n_known array<bigint>, base_score array<double>, score array<double>")
    names = lists.names
    sums = StructType.fromDDL("chunk bigint, kind int, data binary").add("ids", ArrayType(kind))
    lists = StructType([StructField("doc_id", ArrayType(kind)), *lists])

    def scored(words: DataFrame, turn: int) -> DataFrame:
        rows = _mapped(words, lambda batches: deal(batches, turn), schema)
        if order > 1:
            grams = spark.read.schema("part bigint, contexts array<binary>, grams binary").parquet(f"{model.folder}/grams")
            data = F.concat("contexts", F.array("grams"))
            none = [F.lit(None).cast(schema[x].dataType).alias(x) for x in ("chunk", "ids")]
            grams = grams.select("part", F.lit(0).alias("kind"), data.alias("data"), *none)
            rows = rows.unionByName(grams.where(F.col("part") % turns == turn))
        if len(model.spread):
            pairs = spark.read.schema("b bigint, w bigint, c bigint").parquet(f"{model.folder}/pairs")
            rows = rows.unionByName(_mapped(pairs, share, schema).where(F.col("part") % turns == turn))
        found = _together(_mapped(_together(rows, "part"), judge, sums), "chunk")
        return cut(_mapped(found, gather, lists).select(F.inline(F.arrays_zip("doc_id", *names))))

    with _tidy(spark):
        chunks = _chunks(docs).persist(StorageLevel.DISK_ONLY)
        words = stored(_numbered(chunks, model))
        chunks.unpersist()
        found = scored(words, 0)
        for turn in range(1, turns):
            found = found.unionByName(scored(words, turn))
    return found.groupBy("doc_id").agg(*(F.sum(name).alias(name) for name in names))
