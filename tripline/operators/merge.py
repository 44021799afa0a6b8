"""Key-based upsert of a fresh summary into a stored one.

Matched keys take every measure of the source, unmatched source rows are
added and stored-only rows stay as they are; nothing is summed or deleted.
The merge is an anti-join plus a union, both planned by Catalyst: the fresh
side is a grouped summary, so Spark shuffles both sides once on the key, or
broadcasts whichever side its statistics show to be small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyViolationError(ValueError):
    """The source of a merge has a NULL or repeated key."""


def key_violations(source: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row: source rows, rows with a NULL key column, and keys occurring more than once.

    One grouped pass over the source; the second aggregation runs over one
    row per distinct key.
    """
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    grouped = source.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    return grouped.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(any_null, F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(~any_null & (F.col("_n") > 1)).cast("bigint").alias("repeated_keys"),
    )


def check_source_keys(source: DataFrame, key: Sequence[str]) -> int:
    """Raise ``KeyViolationError`` unless every source key is complete and unique.

    Returns the number of source rows, counted in the same pass.
    """
    row = key_violations(source, key).first()
    if row["null_keys"] or row["repeated_keys"]:
        raise KeyViolationError(
            f"merge source has {row['null_keys']} rows with NULL keys and "
            f"{row['repeated_keys']} repeated keys on {list(key)}"
        )
    return int(row["rows"])


def match_upsert_keys(target: DataFrame, source: DataFrame, key: Sequence[str]):
    """Split source rows into (matched, unmatched) by the target's keys."""
    keys = target.select(*key)
    return source.join(keys, list(key), "left_semi"), source.join(keys, list(key), "left_anti")


def merge_upsert(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """The target after merging ``source`` by ``key``.

    Columns are bound by name and cast to the target's types, so the merged
    table keeps the target's schema and decimal scales. Stored rows
    whose keys the source lacks stay as they are, repeated keys included, so
    that a check of the keys can find them.
    """
    key = list(key)
    aligned = source.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.schema.fields]
    )
    kept = target.join(aligned.select(*key), key, "left_anti")
    return kept.unionByName(aligned)


def conflict_upsert(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Insert-or-replace by key; the same outcome as ``merge_upsert``."""
    return merge_upsert(target, source, key)
