"""URL filtering against a list of canonical URLs, by a blocked Bloom filter and an exact join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.shared import let, lower_ascii

_BITS = 5  # bits that an entry sets in its 64-bit block
_PER_BLOCK = 6  # entries per block that the filter is sized for
_MOST_BLOCKS = 1 << 20  # bounds the filter to 16 MB; longer lists only let more false positives on to the join


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path of a URL; both empty if it is NULL or has no `://`."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(url, pattern, 1)), F.regexp_extract(url, pattern, 2)


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _mask(key: Column) -> Column:
    """The bits that a key sets in its block."""
    bits = F.xxhash64(F.lit("bits"), key)
    one = F.lit(1).cast("bigint")
    shifted = (
        F.call_function("shiftleft", one, F.shiftrightunsigned(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
        for i in range(_BITS)
    )
    return reduce(Column.bitwiseOR, shifted)


def bloom_filter(keys: DataFrame, blocks: int) -> Column:
    """The filter of `keys` (key) as one value: an array with a 64-bit word for each of `blocks` blocks."""
    filled = keys.groupBy(_block(F.col("key"), blocks).alias("id")).agg(F.bit_or(_mask(F.col("key"))).alias("bits"))
    every = keys.sparkSession.range(blocks).join(filled, "id", "left").select("id", F.coalesce("bits", F.lit(0)).alias("bits"))
    return every.agg(F.sort_array(F.collect_list(F.struct("id", "bits")))["bits"]).scalar()


def verdicts(pages: DataFrame, listed: DataFrame, default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every page of `pages` (page_id, url).

    `listed` (host, path, verdict) holds canonical URLs: lower-case host and
    path, without scheme, query and fragment. An entry covers its host and
    all subdomains, and every path that starts with its own. The longest
    entry that covers a page decides; pages that none covers get `default`
    and a NULL rule. NULL and malformed URLs have an empty host and path.
    Of repeated entries one counts, `block` before `allow`. An empty list
    leaves every page at `default`.

    Only pages that the filter can't rule out are joined with the list; all
    others are decided where they are read.
    """
    entries = (
        listed.where("host IS NOT NULL AND path IS NOT NULL")
        .groupBy(F.concat("host", "path").alias("key"))
        .agg(F.max("verdict").alias("verdict"))
    )
    lengths = [r[0] for r in listed.where("path IS NOT NULL").select(F.length("path")).distinct().collect()]
    blocks = max(1, min(_MOST_BLOCKS, entries.count() // _PER_BLOCK))

    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    suffixes = let(
        F.split("host", r"\."),
        lambda x: F.transform(x, lambda _, i: F.array_join(F.slice(x, i + 1, F.size(x)), ".")),
    )
    starts = F.filter(F.lit(lengths or [0]), lambda n: n <= F.length("path"))
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(starts, lambda n: F.concat(s, F.substr("path", F.lit(1), n)))))

    def possible(key: Column) -> Column:
        return F.get("words", _block(key, blocks)).bitwiseAND(_mask(key)) == _mask(key)

    asked = parsed.withColumn("words", bloom_filter(entries, blocks)).withColumn("keys", F.filter(keys, possible)).drop("words")
    found = (
        asked.where("size(keys) > 0")
        .select("host", "path", "keys")
        .distinct()
        .select("host", "path", F.explode("keys").alias("key"))
        .join(entries, "key")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("key").alias("n"), "key", "verdict")).alias("hit"))
        .select("host", "path", F.col("hit.key").alias("rule"), "hit.verdict")
    )
    hits = asked.where("size(keys) > 0").join(found, ["host", "path"], "left")
    clear = asked.where("size(keys) = 0").withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(None).cast("string")})
    columns = ["page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")]
    return hits.select(columns).unionByName(clear.select(columns))
