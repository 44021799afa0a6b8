"""Continuous ingestion of monthly trip files with Structured Streaming.

A file-arrival stream (``binaryFile`` source, paths only; file contents are
never read by the stream itself) drives one ``foreachBatch`` step per
micro-batch. The stream's checkpoint records which files each batch took, so a
restart resumes after the last committed batch and replays an uncommitted one
with the same files. Every write of a batch is an overwrite of outputs keyed
by that batch or by the monthly files it touched, and is a pure function of
append-only inputs, so a replayed batch rewrites the same rows: no file is
lost or counted twice.

Per batch:

1. raw rows of the new files, every value as text, are written to the raw
   table under partitions (cab_type, file_year, file_month, ingest_batch);
2. the trip table partitions (cab_type, file_year, file_month) that got raw
   rows are recomputed from all their raw rows (the trip table is the per-key
   state: a month's rows arriving in several batches still deduplicate
   together). Other classes' trips of the same month stay as they are. Where
   all rows came with this batch, they are taken from the arriving files,
   whose typed values need no parsing;
3. per (class, file period, zone, date, hour) running totals are recomputed
   for the same partitions;
4. the stored zone demand summary is partitioned by pickup month; every
   month holding a zone-hour of the touched partitions is re-derived from
   the totals of all files, so late rows count in the hour of their pickup
   and rounding applies to final means, never to partial ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripline.operators.clean import clean, period_filter
from tripline.operators.summaries import zone_demand_from_totals, zone_totals
from tripline.schemas import (
    CLASSES,
    CLEAN_TRIPS,
    LINEAGE_COLUMNS,
    METERED_CLASSES,
    PERIOD_COLUMNS,
    ZONE_DEMAND,
)
from tripline.sources.trip_files import build_raw, raw_frames, read_available_sources

# A monthly file's identity, found anywhere in its path (file or folder name).
FILE_IDENTITY = re.compile(r"(yellow|green|fhv)_tripdata_(\d{4})-(\d{2})\.parquet")

BATCH_COLUMN = "ingest_batch"
# Arriving files that one batch takes at most; the others wait for the next.
FILES_PER_BATCH = 1000
PICKUP_MONTH = "pickup_month"

# One class's file of one month: (cab_type, file_year, file_month).
MonthlyFile = tuple[str, int, int]


def _by_class(files: Iterable[MonthlyFile]) -> dict[str, list[tuple[int, int]]]:
    out: dict[str, list[tuple[int, int]]] = {}
    for cab_type, year, month in files:
        out.setdefault(cab_type, []).append((year, month))
    return out


def _rows_of(files: Iterable[MonthlyFile]) -> Column:
    """Rows of the given classes' months."""
    tests = [(F.col("cab_type") == c) & period_filter(periods) for c, periods in _by_class(files).items()]
    return reduce(Column.__or__, tests)


@contextmanager
def partitions_open(spark: SparkSession, most: int = 16) -> Iterator[None]:
    """Writes in this block keep the files of up to `most` partitions open per task.

    Spark else sorts all rows by partition before it writes them, which costs
    more than the write itself where rows are wide. A task that meets more
    partitions sorts the rows of the others.
    """
    option = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(option)
    spark.conf.set(option, most)
    try:
        yield
    finally:
        spark.conf.set(option, before)


class TripStream:
    """Tables maintained by the trip file stream, all under one root folder."""

    def __init__(self, spark: SparkSession, landing: str, root: str):
        self.spark = spark
        self.landing = landing.rstrip("/")
        self.root = root.rstrip("/")
        self.raw_path = f"{self.root}/raw_trips"
        self.trips_path = f"{self.root}/clean_trips"
        self.totals_path = f"{self.root}/zone_hour_totals"
        self.summary_path = f"{self.root}/zone_demand_trend"
        self.ignored_path = f"{self.root}/ignored_files"
        self.checkpoint = f"{self.root}/_checkpoint"

    # Stream ------------------------------------------------------------------

    def start(
        self,
        clean_trips: bool = True,
        zone_demand: bool = True,
        max_files_per_trigger: int = FILES_PER_BATCH,
        available_now: bool = True,
    ) -> StreamingQuery:
        """Start processing the landing folder; returns the running query.

        With ``available_now`` the query processes every file present and
        stops; otherwise it keeps watching the folder.
        """
        reader = (
            self.spark.readStream.format("binaryFile")
            .schema("path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY")
            .option("pathGlobFilter", "*.parquet")
            .option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", str(max_files_per_trigger))
        )
        arrivals = reader.load(self.landing).select("path")

        def step(batch: DataFrame, batch_id: int) -> None:
            with partitions_open(self.spark):
                self.process(batch, batch_id, clean_trips, zone_demand)

        writer = arrivals.writeStream.foreachBatch(step).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def process(self, batch: DataFrame, batch_id: int, clean_trips: bool, zone_demand: bool) -> None:
        """One micro-batch: raw append, then the touched periods downstream."""
        paths = sorted(r["path"] for r in batch.collect())
        files = [(p, FILE_IDENTITY.search(p)) for p in paths]
        ignored = [(p,) for p, m in files if not m]
        if ignored:
            names = self.spark.createDataFrame(ignored, "path string")
            names.write.mode("overwrite").parquet(f"{self.ignored_path}/{BATCH_COLUMN}={batch_id}")
        files = [(p, m) for p, m in files if m]
        if not files:
            return
        frames, periods = self._open(files), {(int(m.group(2)), int(m.group(3))) for _, m in files}
        self._append_raw(frames, periods, batch_id)
        touched = self._touched(batch_id)
        if touched and (clean_trips or zone_demand):
            self._rebuild_trips(frames, touched)
        metered = [f for f in touched if f[0] in METERED_CLASSES]
        if metered and zone_demand:
            self._refresh_zone_demand(metered)

    def _open(self, files) -> dict[str, list[DataFrame]]:
        by_class: dict[str, list[str]] = {}
        for path, m in files:
            by_class.setdefault(m.group(1), []).append(path)
        frames, unreadable = read_available_sources(self.spark, by_class)
        if unreadable:
            raise FileNotFoundError(f"cannot open arriving files: {unreadable}")
        return frames

    def _append_raw(self, frames: Mapping[str, Sequence[DataFrame]], periods, batch_id: int) -> None:
        raw = build_raw(frames, periods).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        (
            raw.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*LINEAGE_COLUMNS, BATCH_COLUMN)
            .parquet(self.raw_path)
        )

    def _touched(self, batch_id: int) -> dict[MonthlyFile, bool]:
        """The classes' months with raw rows of this batch, and whether earlier batches brought rows of them too."""
        batches: dict[MonthlyFile, set[int]] = {}
        for folder in self._found(f"{self.raw_path}/cab_type=*/file_year=*/file_month=*/{BATCH_COLUMN}=*"):
            cab_type, year, month, batch = (part.split("=", 1)[1] for part in folder.split("/")[-4:])
            batches.setdefault((cab_type, int(year), int(month)), set()).add(int(batch))
        return {f: len(b) > 1 for f, b in sorted(batches.items()) if batch_id in b}

    def _rebuild_trips(self, frames: Mapping[str, Sequence[DataFrame]], touched: Mapping[MonthlyFile, bool]) -> None:
        parts = []
        if new := _by_class(f for f, grown in touched.items() if not grown):
            typed = raw_frames({c: frames[c] for c in new}, [p for periods in new.values() for p in periods])
            parts.append(clean({c: typed[c].filter(period_filter(periods)) for c, periods in new.items()}))
        if grown := [f for f, grown in touched.items() if grown]:
            parts.append(clean(self._read_raw(grown)))
        trips = reduce(DataFrame.unionByName, parts).select(*CLEAN_TRIPS.schema.fieldNames())
        (
            trips.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*LINEAGE_COLUMNS)
            .parquet(self.trips_path)
        )

    def _refresh_zone_demand(self, touched: Sequence[MonthlyFile]) -> None:
        trips = self.spark.read.schema(CLEAN_TRIPS.schema).parquet(self.trips_path)
        partial = zone_totals(trips.filter(_rows_of(touched)))
        (
            partial.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*LINEAGE_COLUMNS)
            .parquet(self.totals_path)
        )
        totals = self.spark.read.schema(partial.schema).parquet(self.totals_path)
        month = F.date_format("trip_date", "yyyy-MM")
        months = [r[0] for r in totals.filter(_rows_of(touched)).select(month).distinct().collect()]
        fresh = zone_demand_from_totals(totals.filter(month.isin(months)))
        (
            fresh.withColumn(PICKUP_MONTH, F.date_format("trip_date", "yyyy-MM"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PICKUP_MONTH)
            .parquet(self.summary_path)
        )

    # Reads -------------------------------------------------------------------

    def _read_raw_table(self) -> DataFrame:
        return self.spark.read.option("mergeSchema", "true").parquet(self.raw_path)

    def _found(self, pattern: str) -> list[str]:
        """The files and folders that match; monthly files without rows leave no folder."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(pattern)
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
        return [status.getPath().toString() for status in found or ()]

    def _read_raw(self, files: Iterable[MonthlyFile]) -> DataFrame:
        """Raw rows of the given classes' months only: their partition folders are listed, no others."""
        folders = [f"{self.raw_path}/cab_type={c}/file_year={y}/file_month={m}" for c, y, m in files]
        return self.spark.read.option("mergeSchema", "true").option("basePath", self.raw_path).parquet(*folders)

    def raw(self) -> DataFrame:
        """The raw table in layout order (class by class), without batch ids."""
        df = self._read_raw_table()
        order: dict[str, None] = {}
        present = set(df.columns)
        for cab_type in CLASSES:
            part = f"{self.raw_path}/cab_type={cab_type}"
            try:
                cols = self.spark.read.option("mergeSchema", "true").parquet(part).columns
            except Exception:
                continue
            for c in cols:
                if c in present and c not in LINEAGE_COLUMNS and c not in PERIOD_COLUMNS and c != BATCH_COLUMN:
                    order.setdefault(c, None)
        return df.select(*order, *LINEAGE_COLUMNS)

    def ignored_files(self) -> DataFrame:
        """(path, ingest_batch) of arrived files whose names tell no class and month, so that none of their rows were taken."""
        if not self._found(self.ignored_path):
            return self.spark.createDataFrame([], f"path string, {BATCH_COLUMN} int")
        return self.spark.read.parquet(self.ignored_path)

    def trips(self) -> DataFrame:
        """The trip table maintained by the stream, in layout order."""
        return self.spark.read.parquet(self.trips_path).select(*CLEAN_TRIPS.schema.fieldNames())

    def zone_demand(self) -> DataFrame:
        """The stored zone demand summary maintained by the stream."""
        return self.spark.read.parquet(self.summary_path).select(*ZONE_DEMAND.schema.fieldNames())


def stream_trip_files(
    spark: SparkSession,
    landing: str,
    root: str,
    max_files_per_trigger: int = FILES_PER_BATCH,
    clean_trips: bool = True,
    zone_demand: bool = True,
) -> TripStream:
    """Process every file in ``landing`` now (resuming from saved progress) and return the tables."""
    stream = TripStream(spark, landing, root)
    query = stream.start(clean_trips, zone_demand, max_files_per_trigger, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return stream

