"""Table layouts, keys, vehicle-class mappings and validation bounds.

Everything the pipeline needs to know about shapes lives here as data, so
that a new vehicle class or a changed bound is a change of configuration,
not of code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import types as T

# The three vehicle classes, in the order their columns enter the raw layout.
CLASSES: tuple[str, ...] = ("yellow", "green", "fhv")

# Classes that carry fares; only these feed the fare-based summaries.
METERED_CLASSES: tuple[str, ...] = ("yellow", "green")


@dataclass(frozen=True)
class ClassLayout:
    """Where one vehicle class keeps the trip fields in its raw rows.

    ``measures`` says whether fare, distance, tip, total and passenger count
    exist for the class; when they do not, the trip table gets typed NULLs
    and the positive-amount test is skipped.
    """

    name: str
    pickup: str
    dropoff: str
    measures: bool


CLASS_LAYOUTS: dict[str, ClassLayout] = {
    "yellow": ClassLayout("yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime", True),
    "green": ClassLayout("green", "lpep_pickup_datetime", "lpep_dropoff_datetime", True),
    "fhv": ClassLayout("fhv", "pickup_datetime", "dropoff_datetime", False),
}

# Validation bounds of the trip table.
PICKUP_START = dt.datetime(2019, 1, 1)  # inclusive
PICKUP_END = dt.datetime(2025, 1, 1)  # exclusive
MIN_DURATION_MIN = 1.0
MAX_DURATION_MIN = 300.0
MIN_ZONE = 1
MAX_ZONE = 263

# Default file periods: the twelve months of 2023.
DEFAULT_PERIODS: tuple[tuple[int, int], ...] = tuple((2023, m) for m in range(1, 13))

# Lineage columns every raw row carries after its source columns.
LINEAGE_COLUMNS = ("cab_type", "file_year", "file_month")

# Trip table layout (before trip_id and loaded_at are added).
TRIP_FIELDS = T.StructType(
    [
        T.StructField("cab_type", T.StringType()),
        T.StructField("pickup_at", T.TimestampNTZType()),
        T.StructField("dropoff_at", T.TimestampNTZType()),
        T.StructField("pickup_zone_id", T.IntegerType()),
        T.StructField("dropoff_zone_id", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_duration_min", T.DoubleType()),
        T.StructField("dispatching_base_num", T.StringType()),
        T.StructField("file_year", T.IntegerType()),
        T.StructField("file_month", T.IntegerType()),
        T.StructField("vendor_id", T.StringType()),
    ]
)
TRIP_COLUMNS: tuple[str, ...] = tuple(TRIP_FIELDS.fieldNames())

CLEAN_TRIPS_SCHEMA = T.StructType(
    TRIP_FIELDS.fields
    + [
        T.StructField("trip_id", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# One trip per key within a file period.
TRIP_KEY: tuple[str, ...] = ("cab_type", "pickup_at", "dropoff_at", "pickup_zone_id")
PERIOD_COLUMNS: tuple[str, ...] = ("file_year", "file_month")

# Survivor order among duplicates: every non-key column, ascending, NULLs last.
SURVIVOR_ORDER: tuple[str, ...] = (
    "dropoff_zone_id",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "passenger_count",
    "trip_duration_min",
    "dispatching_base_num",
    "vendor_id",
)

ZONE_DEMAND_SCHEMA = T.StructType(
    [
        T.StructField("pickup_zone_id", T.IntegerType()),
        T.StructField("trip_date", T.DateType()),
        T.StructField("hour_of_day", T.IntegerType()),
        T.StructField("trip_count", T.LongType()),
        T.StructField("avg_fare", T.DecimalType(10, 2)),
        T.StructField("avg_distance", T.DecimalType(10, 2)),
        T.StructField("avg_tip_pct", T.DecimalType(10, 4)),
    ]
)
FARE_PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("cab_type", T.StringType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("hour_of_day", T.IntegerType()),
        T.StructField("trip_count", T.LongType()),
        T.StructField("avg_fare", T.DecimalType(18, 2)),
        T.StructField("avg_tip_amount", T.DecimalType(18, 2)),
        T.StructField("avg_duration_min", T.DecimalType(18, 1)),
        T.StructField("surge_index", T.DecimalType(18, 3)),
    ]
)
BASE_RANK_SCHEMA = T.StructType(
    [
        T.StructField("dispatching_base_num", T.StringType()),
        T.StructField("trip_date", T.DateType()),
        T.StructField("trip_count", T.LongType()),
        T.StructField("total_revenue", T.DecimalType(18, 2)),
        T.StructField("avg_fare", T.DecimalType(18, 2)),
        T.StructField("revenue_rank", T.IntegerType()),
    ]
)


#: Partition column of tables that are kept by month: the month's first day.
MONTH = "trip_month"


@dataclass(frozen=True)
class TableSpec:
    """A stored table: its schema, its declared key and its partition columns."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    partitions: tuple[str, ...] = ()
    month_of: str | None = None  # the date column by whose month the stored rows are kept apart


CLEAN_TRIPS = TableSpec("clean_trips", CLEAN_TRIPS_SCHEMA, (), PERIOD_COLUMNS)
ZONE_DEMAND = TableSpec(
    "zone_demand_trend", ZONE_DEMAND_SCHEMA, ("pickup_zone_id", "trip_date", "hour_of_day"), month_of="trip_date"
)
FARE_PROFILE = TableSpec(
    "hourly_fare_profile", FARE_PROFILE_SCHEMA, ("cab_type", "day_of_week", "hour_of_day")
)
BASE_RANK = TableSpec("driver_revenue_rank", BASE_RANK_SCHEMA, ("dispatching_base_num", "trip_date"), month_of="trip_date")

SUMMARY_TABLES: tuple[TableSpec, ...] = (ZONE_DEMAND, FARE_PROFILE, BASE_RANK)
MANAGED_TABLES: tuple[TableSpec, ...] = (CLEAN_TRIPS,) + SUMMARY_TABLES


def source_file_name(cab_type: str, year: int, month: int) -> str:
    """Name of the monthly file of one class, e.g. ``green_tripdata_2023-07.parquet``."""
    return f"{cab_type}_tripdata_{year:04d}-{month:02d}.parquet"


def normalize_periods(periods) -> tuple[tuple[int, int], ...]:
    """Sorted, repeat-free (year, month) pairs; ``None`` means the default."""
    if periods is None:
        periods = DEFAULT_PERIODS
    out = sorted({(int(y), int(m)) for y, m in periods})
    for y, m in out:
        if not 1 <= m <= 12:
            raise ValueError(f"month out of range in period {(y, m)}")
    return tuple(out)
