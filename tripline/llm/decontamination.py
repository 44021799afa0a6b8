"""Benchmark decontamination that also finds questions with exchanged numbers, names or units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.shared import SPACE, cut, let, small_side

#: Words of a template window, and the share of an item's windows that a document must have.
WINDOW = 8
SHARE = 0.5

#: Marks around names, numbers and units, and what stands between neighbours of one kind and between two readings.
NAME, NUMBER, UNIT, NEXT, BREAK = "\u0001", "\u0002", "\u0003", "\u0004", "\u0005"
MARKS = NAME + NUMBER + UNIT
#: Units of measure and currency, as they follow a number.
UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb ml cl l s sec min h hr hrs ms kb mb gb tb hz khz mhz w kw kwh v a "
    "seconds minutes hours days weeks months years meters metres miles feet inches grams kilograms pounds liters "
    "litres percent dollars euros cents usd eur gbp"
).split()

_STEPS = (
    (r"\p{N}+(?:[.,:]\p{N}+)*", f"{NUMBER}$0{NUMBER}"),
    (rf"({NUMBER}\s)((?i:{'|'.join(UNITS)}))(?![\p{{L}}\p{{N}}])", f"$1{UNIT}$2{UNIT}"),
    # A capitalised word inside a sentence, which is after a word or a comma.
    (rf"\p{{Lu}}(?<=[\p{{L}}\p{{N}},;{NUMBER}{UNIT}] \p{{Lu}})[\p{{L}}\p{{M}}'’-]*", f"{NAME}$0{NAME}"),
    # Punctuation, but not inside a number.
    (rf"[^\p{{L}}\p{{M}}\p{{N}}.,:{MARKS}\x20\x09-\x0D]+|[.,:](?!\p{{N}})|(?<!\p{{N}})[.,:]", ""),
)


def _readings(text: Column) -> Column:
    """A text in lower case without punctuation, its slots marked: once with names as slots, once as plain words.

    Only the second finds copies in capitals or without any. Neighbouring
    slots of one kind become one, so that a name may have any number of words.
    """
    text = F.coalesce(text, F.lit(""))
    for pattern, marked in _STEPS:
        text = F.regexp_replace(text, pattern, marked)
    both = let(F.lower(text), lambda t: F.array(t, F.replace(t, F.lit(NAME), F.lit(""))))
    return F.array_distinct(F.transform(both, lambda t: F.regexp_replace(t, rf"([{MARKS}]){SPACE}\1", NEXT)))


def _words(reading: Column) -> Column:
    return F.filter(F.split(reading, SPACE), lambda w: w != "")


def _template(reading: Column) -> Column:
    """The words of a reading, with only a mark for what stands in a slot."""
    return _words(F.regexp_replace(reading, rf"([{MARKS}])[^{MARKS}\x20\x09-\x0D]+\1", "$1"))


def _joined(text: Column) -> Column:
    """All readings of a text in one."""
    return F.array_join(_readings(text), f" {BREAK} ")


def _windows(words: Column) -> Column:
    """Hashes of all windows, by the place of their first word."""

    def paired(step: int):
        return lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step)))

    hashes, width = F.transform(words, lambda w: F.xxhash64(w)), 1
    while width < WINDOW:
        hashes = let(hashes, paired(width))
        width *= 2
    return let(hashes, lambda h: F.slice(h, 1, F.greatest(F.size(h) - WINDOW + 1, F.lit(0))))


def _in_order(hits: Column) -> Column:
    """The longest row of `hits` (place, back) that rises in the item and in the document, where back is -at."""
    kind = "array<struct<place:int,back:int>>"

    def add(rows: Column, hit: Column) -> Column:
        # rows[i] is the row of i + 1 hits that ends first in the document.
        return let(
            F.size(F.filter(rows, lambda r: F.element_at(r, -1).back > hit.back)),
            lambda n: F.concat(
                F.slice(rows, 1, n),
                F.array(F.concat(F.coalesce(F.get(rows, n - 1), F.array().cast(kind)), F.array(hit))),
                F.slice(rows, n + 2, F.size(rows)),
            ).cast(f"array<{kind}>"),
        )

    return F.element_at(F.aggregate(F.array_sort(hits), F.array().cast(f"array<{kind}>"), add), -1)


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, share, exact) for documents of `docs` (doc_id, text) that hold items of `benchmark`.

    An item is found if at least half its template windows occur in the
    document in the item's order, with at most a few words put in or left
    out, and the exchanged slots in them are consistent: every name, number
    or unit of the item stands for one value throughout. exact tells that no
    slot was exchanged. Windows of mostly placeholders prove nothing and are
    left out. Items without any other window, such as those of fewer than 8
    words, are found where all their words stand unchanged. NULL or empty
    texts on either side are never found. Repeated rows count once.
    """
    items = cut(
        benchmark.where("text IS NOT NULL")
        .groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
        .select("item_id", F.explode(_readings(F.col("text"))).alias("reading"))
        .select("item_id", F.xxhash64("item_id", "reading").alias("key"), "reading", _words(F.col("reading")).alias("item_words"))
    )
    placeholders = F.filter(F.slice("words", F.col("place") + 1, WINDOW), lambda w: w.rlike(f"[{MARKS}]"))
    wanted = cut(
        items.withColumn("words", _template(F.col("reading")))
        .select("item_id", "key", "words", F.posexplode(_windows(F.col("words"))).alias("place", "window"))
        .where(F.size(placeholders) <= WINDOW // 2)
        .select("item_id", "key", "place", "window", F.least(F.size("words"), F.lit(2 * WINDOW)).alias("reach"))
    )
    sizes = wanted.groupBy("key").agg(F.count("*").alias("n"))

    # Hits are gathered by their exact start, and by stretches of starts, which overlap, for copies with words put in or left out.
    start, reach = F.col("at") - F.col("place"), F.col("reach")
    stretches = [F.lit(0), start], [F.lit(1), F.floor(start / reach)], [F.lit(2), F.floor(start / reach + 0.5)]
    stretch = F.array(*(F.struct(kind.alias("kind"), number.cast("int").alias("number")) for kind, number in stretches))
    hit = F.struct("place", (-F.col("at")).alias("back"))
    likely = cut(
        docs.select("doc_id", F.posexplode(_windows(_template(_joined(F.col("text"))))).alias("at", "window"))
        .join(small_side(wanted), "window")
        .select("doc_id", "key", hit.alias("hit"), start.alias("start"), F.explode(stretch).alias("stretch"))
        .groupBy("doc_id", "key", "stretch")
        .agg(F.collect_set("hit").alias("hits"), (F.min("start") == F.max("start")).alias("even"))
        .where("stretch.kind = 0 OR NOT even")
        .join(small_side(sizes), "key")
        .where(F.size(F.array_distinct("hits.place")) >= SHARE * F.col("n"))
        .select("doc_id", "key", "n", F.when(F.col("even"), F.col("hits")).otherwise(_in_order(F.col("hits"))).alias("hits"))
        .where(F.size("hits") >= SHARE * F.col("n"))
    )

    def slots(hit: Column) -> Column:
        item, doc = F.slice("item_words", hit.place + 1, WINDOW), F.slice("doc_words", 1 - hit.back, WINDOW)
        return F.filter(F.arrays_zip(item.alias("item"), doc.alias("doc")), lambda x: x.item.rlike(f"[{MARKS}]"))

    texts = docs.join(small_side(likely.select("doc_id").distinct()), "doc_id", "left_semi")
    found = (
        texts.select("doc_id", _words(_joined(F.col("text"))).alias("doc_words"))
        .join(likely, "doc_id")
        .join(small_side(items), "key")
        .select(
            "doc_id",
            "item_id",
            (F.size("hits") / F.col("n")).alias("share"),
            F.array_distinct(F.flatten(F.transform("hits", slots))).alias("pairs"),
        )
        .where(F.size("pairs") == F.size(F.array_distinct(F.col("pairs.item"))))
        .select("doc_id", "item_id", "share", F.forall("pairs", lambda p: p.item == p.doc).alias("exact"))
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("share", "exact")).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )
    return found.unionByName(_whole(docs, items.join(wanted, "item_id", "left_anti")))


def _whole(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The result for `items` (item_id, reading) that documents must hold word for word."""

    def hashes(reading: Column) -> Column:
        return F.transform(_words(F.translate(reading, NEXT + MARKS, " ")), lambda w: F.xxhash64(w))

    items = items.select("item_id", hashes(F.col("reading")).alias("words")).where(F.size("words") > 0)
    wanted = cut(items.select("item_id", F.size("words").alias("n"), F.xxhash64("words").alias("row")).distinct())
    lengths = F.lit([n for n, in wanted.select("n").distinct().collect()]).cast("array<int>")
    # The rows at a text's end are shorter, which does no harm: the text holds them too.
    rows = let(
        hashes(_readings(F.col("text"))[0]),
        lambda h: F.flatten(F.transform(lengths, lambda n: F.transform(h, lambda _, i: F.xxhash64(F.slice(h, i + 1, n))))),
    )
    if wanted.isEmpty():
        docs = docs.limit(0)
    return (
        docs.select("doc_id", F.explode(F.array_distinct(rows)).alias("row"))
        .join(small_side(wanted), "row")
        .select("doc_id", "item_id", F.lit(1.0).alias("share"), F.lit(True).alias("exact"))
        .distinct()
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` without benchmark items, with all their columns."""
    found = cut(contaminated(docs, benchmark).select("doc_id").distinct())
    return docs.join(small_side(found), "doc_id", "left_anti")
