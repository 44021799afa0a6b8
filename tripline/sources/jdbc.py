"""Relational databases as a source and sink, over Spark's JDBC data source.

Reads split by file period (one read partition and one query per period, so
the period predicate runs inside the database); writes go in batches. No
database is bundled: pass the URL and properties of one the deployment has.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tripline.schemas import normalize_periods

# Rows per JDBC insert batch.
WRITE_BATCH_ROWS = 10000


def period_predicates(periods) -> list[str]:
    """One WHERE clause per file period, each becoming one read partition."""
    return [f"file_year = {int(y)} AND file_month = {int(m)}" for y, m in normalize_periods(periods)]


def jdbc_period_scan(
    spark: SparkSession, url: str, table: str, periods, properties: Mapping[str, str] | None = None
) -> DataFrame:
    """Rows of the given file periods of a database table, one partition per period."""
    return spark.read.jdbc(url, table, predicates=period_predicates(periods), properties=dict(properties or {}))


def write_table_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    mode: str = "overwrite",
    batch_rows: int = WRITE_BATCH_ROWS,
) -> None:
    """Write a DataFrame to a database table in insert batches.

    ``mode="overwrite"`` truncates the table instead of dropping it, so the
    table's own definition (keys, indexes, grants) stays in place.
    """
    writer = df.write.mode(mode).option("batchsize", str(batch_rows))
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    writer.jdbc(url, table, properties=dict(properties or {}))


def export_summaries_jdbc(
    tables: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str] | None = None,
    names: Mapping[str, str] | None = None,
) -> list[tuple[str, str]]:
    """Write merged summary tables to the database, replacing their contents.

    This is not an upsert: rows that only the database holds are lost, and a
    write that fails leaves its table empty or partly filled until the next
    one. Use it for tables that nothing else writes to. ``names`` maps summary names to database table names.
    Returns (summary, database table) pairs written.
    """
    written = []
    for summary, df in tables.items():
        target = (names or {}).get(summary, summary)
        write_table_jdbc(df, url, target, properties)
        written.append((summary, target))
    return written

