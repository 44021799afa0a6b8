"""End-to-end jobs: load raw files, clean them, refresh the summaries.

Each job is one or a few Spark actions over lazily built plans. Jobs write
through ``Warehouse``, so a stage that fails leaves every table it had not yet
switched over in its previous state, and rerunning a job with the same
periods gives the same tables.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.operators.clean import clean, period_filter
from tripline.operators.merge import check_source_keys, merge_upsert
from tripline.operators.rejects import KEPT, outcomes
from tripline.operators.summaries import (
    base_rank_from_totals,
    fare_profile_from_totals,
    trip_totals,
    zone_demand_from_totals,
)
from tripline.plans.tables import Warehouse
from tripline.schemas import (
    BASE_RANK,
    CLASSES,
    CLEAN_TRIPS,
    FARE_PROFILE,
    LINEAGE_COLUMNS,
    MONTH,
    PERIOD_COLUMNS,
    SUMMARY_TABLES,
    ZONE_DEMAND,
    TableSpec,
    normalize_periods,
    source_file_name,
)
from tripline.sources.trip_files import (
    FILE_PERIOD,
    NoSourceFilesError,
    build_raw,
    check_collisions,
    file_row_counts,
    read_available_sources,
)

LOG = logging.getLogger(__name__)

RAW_TABLE = "raw_trips"

# Source table names of the three vehicle classes inside a source folder.
SOURCE_TABLES = {c: f"{c}_trip_records" for c in CLASSES}

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("file_year", T.IntegerType()),
        T.StructField("file_month", T.IntegerType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def sources_in(folder: str) -> dict[str, str]:
    """Locations of the three class tables inside a source folder."""
    folder = folder.rstrip("/")
    return {c: f"{folder}/{t}.parquet" for c, t in SOURCE_TABLES.items()}


@dataclass
class LoadReport:
    """What a load wrote: rows per period, and the requested files it skipped."""

    rows: DataFrame
    skipped: list[tuple[str, int, int]]
    unreadable: tuple[str, ...] = ()
    written: int = 0

    def total(self) -> int:
        return int(self.rows.agg(F.coalesce(F.sum("row_count"), F.lit(0))).first()[0])


def present_periods(raw, periods) -> list[tuple[int, int]]:
    """The requested periods that have raw rows.

    ``raw`` is one raw DataFrame or a mapping of class name to raw rows. The
    distinct runs over ``source_file`` (dictionary-encoded in Parquet, and
    the column the file filter is pushed down on) or over the partition
    columns of a stored raw table, and returns at most one row per file.
    """
    parts = list(raw.values()) if isinstance(raw, Mapping) else [raw]
    wanted = set(periods)
    found: set[tuple[int, int]] = set()
    for p in parts:
        if "source_file" in p.columns:
            names = p.select("source_file").distinct()
            for r in names.select(
                F.regexp_extract("source_file", FILE_PERIOD, 1).try_cast("int"),
                F.regexp_extract("source_file", FILE_PERIOD, 2).try_cast("int"),
            ).collect():
                found.add((r[0], r[1]))
        else:
            cols = p.select(F.col("file_year").cast("int"), F.col("file_month").cast("int")).distinct()
            found.update((r[0], r[1]) for r in cols.collect())
    return sorted(found & wanted)


def _period_counts(df: DataFrame, table_name: str) -> DataFrame:
    return df.groupBy(*PERIOD_COLUMNS).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"), *PERIOD_COLUMNS, "row_count"
    )


def load_raw_trips(
    spark: SparkSession,
    sources: Mapping[str, str | Sequence[str]],
    warehouse: Warehouse,
    periods=None,
) -> LoadReport:
    """Load the requested monthly files of all classes into the raw table, replacing it.

    Fails on column names that collide after normalizing, and when none of
    the requested files has rows (then nothing is written). Absent files are
    skipped and reported.
    """
    periods = normalize_periods(periods)
    frames, unreadable = read_available_sources(spark, sources)
    requested = [(c, y, m) for c in sources for (y, m) in periods]
    if not frames:
        raise NoSourceFilesError(f"none of the {len(requested)} requested files could be opened")
    check_collisions({f"{k}[{i}]": d for k, v in frames.items() for i, d in enumerate(v)})
    present = {
        (r["cab_type"], r["file_year"], r["file_month"])
        for r in file_row_counts(frames, periods).collect()
    }
    skipped = [t for t in requested if t not in present]
    if not present:
        raise NoSourceFilesError(f"none of the {len(requested)} requested files has rows")
    written = warehouse.replace(RAW_TABLE, build_raw(frames, periods), partitions=LINEAGE_COLUMNS)
    return LoadReport(_period_counts(warehouse.read(RAW_TABLE), RAW_TABLE), skipped, tuple(unreadable), written)


def write_clean_trips(
    spark: SparkSession,
    warehouse: Warehouse,
    raw=None,
    periods=None,
    loaded_at: dt.datetime | None = None,
) -> LoadReport:
    """Clean the raw rows of the requested periods into the trip table, replacing it.

    Periods without raw rows are skipped. When every requested period is
    empty the old trip table stays (it is created empty if absent) and the
    report holds no rows.
    """
    periods = normalize_periods(periods)
    if raw is None:
        raw = warehouse.read(RAW_TABLE)
        stored = {(int(p["file_year"]), int(p["file_month"])) for p in warehouse.partitions(RAW_TABLE)}
        present = sorted(stored & set(periods))
    else:
        present = present_periods(raw, periods)
    skipped = [(p[0], p[1]) for p in periods if p not in set(present)]
    if not present:
        warehouse.ensure(CLEAN_TRIPS)
        return LoadReport(spark.createDataFrame([], METRICS_SCHEMA), [("all", y, m) for y, m in skipped])
    trips = clean(raw, present, loaded_at)
    written = warehouse.replace_spec(CLEAN_TRIPS, trips)
    rows = _period_counts(warehouse.read_spec(CLEAN_TRIPS), CLEAN_TRIPS.name)
    return LoadReport(rows, [("all", y, m) for y, m in skipped], (), written)


def backfill_periods(
    spark: SparkSession,
    warehouse: Warehouse,
    raw,
    periods,
    loaded_at: dt.datetime | None = None,
) -> LoadReport:
    """Replace only the given periods of the stored trip table, all at once.

    Periods with raw rows get freshly cleaned rows, or none if no row is
    valid; periods without raw rows keep what the table holds. Every other
    period's files stay as they are, and a run that stops early leaves all
    periods as they were.
    """
    periods = normalize_periods(periods)
    warehouse.ensure(CLEAN_TRIPS)
    present = present_periods(raw, periods)
    if present:
        replaced = [dict(zip(CLEAN_TRIPS.partitions, p)) for p in present]
        warehouse.replace_spec(CLEAN_TRIPS, clean(raw, present, loaded_at), only=replaced)
    written = warehouse.read_spec(CLEAN_TRIPS).filter(period_filter(present or periods))
    return LoadReport(_period_counts(written, CLEAN_TRIPS.name), [])


#: Raw rows that cleaning leaves out, as text, with their outcome.
QUARANTINE_TABLE = "rejected_trips"


def quarantine_rejects(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Write the rows of ``raw`` that don't become trips to the quarantine table; counts of all outcomes.

    Returns cab_type, file_year, file_month, outcome and row_count. Kept rows
    are what the quarantined ones leave of all, so the counts add up.
    """
    rejected = outcomes(raw).where(F.col("outcome") != KEPT)
    warehouse.replace(QUARANTINE_TABLE, rejected, LINEAGE_COLUMNS)
    by_file = [F.col(c).cast("string" if c == "cab_type" else "int").alias(c) for c in LINEAGE_COLUMNS]
    counted = warehouse.read(QUARANTINE_TABLE).groupBy(*by_file, "outcome").agg(F.count("*").alias("row_count"))
    every = raw.groupBy(*by_file).agg(F.count("*").alias("row_count"))
    less = counted.select(*LINEAGE_COLUMNS, (-F.col("row_count")).alias("row_count"))
    kept = every.unionByName(less).groupBy(*LINEAGE_COLUMNS).agg(F.sum("row_count").alias("row_count")).where("row_count > 0")
    return counted.unionByName(kept.withColumn("outcome", F.lit(KEPT))).select(*LINEAGE_COLUMNS, "outcome", "row_count")


#: Partial sums of the trip table, kept per file period; the summaries are rolled up from them.
TOTALS_TABLE = "trip_totals"

FRESH_SUMMARIES = {
    ZONE_DEMAND.name: zone_demand_from_totals,
    FARE_PROFILE.name: fare_profile_from_totals,
    BASE_RANK.name: base_rank_from_totals,
}

REFRESH_SCHEMA = "table_name string, source_rows bigint, table_rows bigint"
CHANGE_SCHEMA = "table_name string, trip_month date, inserted_rows bigint, updated_rows bigint, unchanged_rows bigint"


def refresh_summaries(
    spark: SparkSession, warehouse: Warehouse, trips: DataFrame | None = None
) -> DataFrame:
    """Recompute the three summaries from the whole trip table and merge each by key.

    The trips are read once, into partial sums that all three are rolled up
    from. Summary tables are created when absent. Each fresh summary is
    checked for NULL or repeated keys before anything of it is written, and
    only its months with changes are. Returns one row per summary:
    table_name, source_rows, table_rows.
    """
    if trips is None:
        trips = warehouse.read_spec(CLEAN_TRIPS)
    warehouse.replace(TOTALS_TABLE, trip_totals(trips), PERIOD_COLUMNS)
    merged = _merge_all(warehouse)
    rows = [(name, source_rows, sum(sum(change[1:]) for change in changes)) for name, source_rows, changes in merged]
    return spark.createDataFrame(rows, REFRESH_SCHEMA)


def backfill_summaries(
    spark: SparkSession, warehouse: Warehouse, raw, periods, loaded_at: dt.datetime | None = None
) -> DataFrame:
    """Replace the given periods of the trip table and bring the three stored summaries up to date.

    Only the partial sums of these periods are taken anew; those of all
    others are kept from the last refresh, which must have been made. Every
    table is switched in one step, and running again after a stop, with the
    same files, completes what is left. Returns one row per summary and month
    with rows: inserted_rows, updated_rows and unchanged_rows.
    """
    periods = normalize_periods(periods)
    backfill_periods(spark, warehouse, raw, periods, loaded_at)
    trips = warehouse.read_spec(CLEAN_TRIPS).filter(period_filter(periods))
    replaced = [dict(zip(PERIOD_COLUMNS, p)) for p in periods]
    warehouse.replace(TOTALS_TABLE, trip_totals(trips), PERIOD_COLUMNS, only=replaced)
    rows = [(name, *change) for name, _, changes in _merge_all(warehouse) for change in changes]
    return spark.createDataFrame(rows, CHANGE_SCHEMA)


def _merge_all(warehouse: Warehouse) -> list[tuple[str, int, list[tuple]]]:
    """``merge_summary`` for all three, side by side: each is a row of small jobs that would leave a cluster idle."""
    totals = warehouse.read(TOTALS_TABLE)

    def merge(spec: TableSpec) -> tuple[str, int, list[tuple]]:
        warehouse.ensure(spec)
        return spec.name, *merge_summary(warehouse, spec, FRESH_SUMMARIES[spec.name](totals))

    with ThreadPoolExecutor(len(SUMMARY_TABLES)) as pool:
        return list(pool.map(merge, SUMMARY_TABLES))


def merge_summary(warehouse: Warehouse, spec: TableSpec, fresh: DataFrame) -> tuple[int, list[tuple]]:
    """Merge a fresh summary into its stored table by key, writing only the months in which a row is new or changed.

    Returns the fresh rows, and (month, inserted, updated, unchanged rows) of
    the table afterwards. A summary without months is one unit, with month NULL.
    """
    month = (F.trunc(spec.month_of, "month") if spec.month_of else F.lit(None).cast("date")).alias(MONTH)
    fresh = fresh.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields]).persist()
    try:
        source_rows = check_source_keys(fresh, spec.key)
        stored = warehouse.read_spec(spec)
        known = stored.select(*spec.key, F.lit(True).alias("known")).distinct()
        changed = fresh.subtract(stored).join(known, list(spec.key), "left").groupBy(month)
        changes = {
            r[0]: (r[1], r[2]) for r in changed.agg(F.count_if(F.col("known").isNull()), F.count("known")).collect()
        }
        if changes:
            by_month = spec.month_of and MONTH in warehouse.partition_columns(spec.name)
            touched = month.isin(list(changes)) if by_month else F.lit(True)
            merged = merge_upsert(stored.where(touched), fresh.where(touched), spec.key)
            warehouse.replace_spec(spec, merged, only=[{MONTH: m} for m in changes] if by_month else None)
    finally:
        fresh.unpersist()
    after = warehouse.read_spec(spec).groupBy(month).count().orderBy(MONTH).collect()
    return source_rows, [(m, *changes.get(m, (0, 0)), n - sum(changes.get(m, (0, 0)))) for m, n in after]


def full_refresh(
    spark: SparkSession,
    sources: Mapping[str, str | Sequence[str]],
    warehouse: Warehouse,
    periods=None,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Load, clean and refresh for one set of periods; rows of every table written.

    The same periods drive every stage, and the first failing stage stops the
    run. Requested files that are absent or can't be opened are logged as
    warnings. Returns table_name, row_count.
    """
    periods = normalize_periods(periods)
    raw_report = load_raw_trips(spark, sources, warehouse, periods)
    for path in raw_report.unreadable:
        LOG.warning("not loaded, could not be opened: %s", path)
    for cab_type, year, month in raw_report.skipped:
        LOG.warning("not loaded, no rows: %s", source_file_name(cab_type, year, month))
    clean_report = write_clean_trips(spark, warehouse, None, periods, loaded_at)
    refreshed = refresh_summaries(spark, warehouse).collect()
    counts = [
        (RAW_TABLE, raw_report.written),
        (CLEAN_TRIPS.name, clean_report.written),
    ] + [(r["table_name"], r["table_rows"]) for r in refreshed]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
