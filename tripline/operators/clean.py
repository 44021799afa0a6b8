"""Raw rows to the typed trip table: conform each class, validate, deduplicate.

All steps are lazy ``DataFrame -> DataFrame`` functions. Filters come before
the only shuffle (deduplication), so invalid rows never cross the network,
and a filter on ``cab_type`` prunes the other classes' scans entirely.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.functions import (
    date_prefix_of,
    duration_minutes,
    int_of,
    measure_of,
    timestamp_of,
    trip_id_digest,
)
from tripline.schemas import (
    CLASS_LAYOUTS,
    MAX_DURATION_MIN,
    MAX_ZONE,
    MIN_DURATION_MIN,
    MIN_ZONE,
    PERIOD_COLUMNS,
    PICKUP_END,
    PICKUP_START,
    SURVIVOR_ORDER,
    TRIP_COLUMNS,
    TRIP_FIELDS,
    TRIP_KEY,
    ClassLayout,
)


def read_values(raw: DataFrame, layout: ClassLayout) -> tuple[dict[str, Column], Column, Column]:
    """How one class's raw columns give the trip layout, and two row tests.

    The tests are whether both times begin with a date, and whether fare,
    distance and total exceed 0 (always true for a class without measures).

    Raw columns are normally text. A frame may also keep a source column's
    own type (a stored timestamp or number); it is then treated exactly as
    its text form would be, without rendering and re-parsing the text.
    """
    types = {f.name: f.dataType for f in raw.schema.fields}
    text = T.StringType()

    def column(name: str) -> tuple[Column, T.DataType]:
        if name in types:
            return F.col(name), types[name]
        return F.lit(None).cast("string"), text

    pickup, dropoff = column(layout.pickup), column(layout.dropoff)
    dated = date_prefix_of(*pickup) & date_prefix_of(*dropoff)
    pickup_at, dropoff_at = timestamp_of(*pickup), timestamp_of(*dropoff)
    measures = dict.fromkeys(("trip_distance", "fare_amount", "tip_amount", "total_amount", "passenger_count"), F.lit(None))
    base, paid = column("dispatching_base_num")[0].cast("string"), F.lit(True)
    if layout.measures:
        measures = {m: (int_of if m == "passenger_count" else measure_of)(*column(m)) for m in measures}
        base = F.lit(None)
        paid = F.coalesce(
            (measures["fare_amount"] > 0) & (measures["trip_distance"] > 0) & (measures["total_amount"] > 0), F.lit(False)
        )
    values = {
        "cab_type": F.lit(layout.name),
        "pickup_at": pickup_at,
        "dropoff_at": dropoff_at,
        "pickup_zone_id": int_of(*column("pulocationid")),
        "dropoff_zone_id": int_of(*column("dolocationid")),
        **measures,
        "trip_duration_min": duration_minutes(pickup_at, dropoff_at),
        "dispatching_base_num": base,
        "file_year": F.col("file_year"),
        "file_month": F.col("file_month"),
        "vendor_id": column("vendorid")[0].cast("string"),
    }
    return {f.name: values[f.name].cast(f.dataType) for f in TRIP_FIELDS.fields}, dated, paid


def read_trips(raw: DataFrame, layout: ClassLayout, *keep: Column) -> DataFrame:
    """One class's raw rows in the trip layout, after `keep`, with the two row tests as ``dated`` and ``paid``.

    Spark moves a filter below the columns it tests and then works these out
    again for every mention. Parsing text is too dear for that, so parsed
    columns pass through a generator, which no filter on them can cross.
    """
    values, dated, paid = read_values(raw, layout)
    rows = raw.filter(F.col("cab_type") == layout.name).select(
        *keep, *[v.alias(k) for k, v in values.items()], dated.alias("dated"), paid.alias("paid")
    )
    if not any(f.name in (layout.pickup, layout.dropoff) and isinstance(f.dataType, T.StringType) for f in raw.schema.fields):
        return rows
    given = ("cab_type", "dispatching_base_num", *PERIOD_COLUMNS, "vendor_id")
    parsed = [c for c in (*TRIP_COLUMNS, "dated", "paid") if c not in given]
    kept = rows.columns[: len(rows.columns) - len(values) - 2]
    return rows.select(*kept, *given, F.inline(F.array(F.struct(*parsed)))).select(*rows.columns)


def conform_class(raw: DataFrame, layout: ClassLayout) -> DataFrame:
    """Map one class's raw rows to the trip layout.

    Keeps rows whose two time texts start with a date; for classes with
    measures, also keeps only rows whose fare, distance and total exceed 0.
    No window, chronology, duration or zone test happens here.
    """
    return read_trips(raw, layout).filter("dated AND paid").select(*TRIP_COLUMNS)


def _rows_of(raw, cab_type: str) -> DataFrame:
    return raw[cab_type] if isinstance(raw, Mapping) else raw


def conform_yellow(raw) -> DataFrame:
    """Yellow raw rows in the trip layout."""
    return conform_class(_rows_of(raw, "yellow"), CLASS_LAYOUTS["yellow"])


def conform_green(raw) -> DataFrame:
    """Green raw rows in the trip layout."""
    return conform_class(_rows_of(raw, "green"), CLASS_LAYOUTS["green"])


def conform_fhv(raw) -> DataFrame:
    """For-hire raw rows in the trip layout; amounts are NULL, the base is kept as given."""
    return conform_class(_rows_of(raw, "fhv"), CLASS_LAYOUTS["fhv"])


def conform_all(raw) -> DataFrame:
    """The three conformed classes as one bag union.

    ``raw`` is either one raw DataFrame holding all classes, or a mapping of
    class name to that class's raw rows.
    """
    if isinstance(raw, Mapping):
        parts = [conform_class(raw[c], CLASS_LAYOUTS[c]) for c in CLASS_LAYOUTS if c in raw]
    else:
        parts = [conform_class(raw, CLASS_LAYOUTS[c]) for c in CLASS_LAYOUTS]
    return union_classes(*parts)


def in_pickup_window(start: dt.datetime = PICKUP_START, end: dt.datetime = PICKUP_END) -> Column:
    """Pickup in the half-open window ``[start, end)``."""
    pickup = F.col("pickup_at")
    return (pickup >= wall_clock(start)) & (pickup < wall_clock(end))


def is_chronological() -> Column:
    """Dropoff strictly after pickup, at full precision."""
    return F.col("dropoff_at") > F.col("pickup_at")


def has_valid_duration(lo: float = MIN_DURATION_MIN, hi: float = MAX_DURATION_MIN) -> Column:
    """Whole-second duration between ``lo`` and ``hi`` minutes, both inclusive."""
    return F.col("trip_duration_min").between(lo, hi)


def has_known_zones(lo: int = MIN_ZONE, hi: int = MAX_ZONE) -> Column:
    """Both pickup and dropoff zone in ``lo..hi``."""
    return F.col("pickup_zone_id").between(lo, hi) & F.col("dropoff_zone_id").between(lo, hi)


def validity(
    start: dt.datetime = PICKUP_START,
    end: dt.datetime = PICKUP_END,
    min_minutes: float = MIN_DURATION_MIN,
    max_minutes: float = MAX_DURATION_MIN,
    min_zone: int = MIN_ZONE,
    max_zone: int = MAX_ZONE,
) -> Column:
    """The row test of the trip table; NULL in any tested column fails it."""
    return (
        in_pickup_window(start, end)
        & is_chronological()
        & has_valid_duration(min_minutes, max_minutes)
        & has_known_zones(min_zone, max_zone)
    )


def wall_clock(value: dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal built from text, so no time zone can shift it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _keep(df: DataFrame, cond: Column) -> DataFrame:
    return df.filter(F.coalesce(cond, F.lit(False)))


def filter_pickup_window(df: DataFrame, start=PICKUP_START, end=PICKUP_END) -> DataFrame:
    """Trips whose pickup lies in ``[start, end)``; the pickup need not lie in its file's month."""
    return _keep(df, in_pickup_window(start, end))


def filter_chronology(df: DataFrame) -> DataFrame:
    """Trips whose dropoff is after their pickup."""
    return _keep(df, is_chronological())


def filter_duration(df: DataFrame, lo: float = MIN_DURATION_MIN, hi: float = MAX_DURATION_MIN) -> DataFrame:
    """Trips lasting ``lo`` to ``hi`` minutes, both ends inclusive."""
    return _keep(df, has_valid_duration(lo, hi))


def filter_zones(df: DataFrame, lo: int = MIN_ZONE, hi: int = MAX_ZONE) -> DataFrame:
    """Trips whose two zones are both known (``lo..hi``), for every class."""
    return _keep(df, has_known_zones(lo, hi))


def filter_timestamp_shape(df: DataFrame, columns) -> DataFrame:
    """Rows whose given time columns all start with a date (text) or hold a stored time."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = F.lit(True)
    for c in columns:
        cond = cond & date_prefix_of(F.col(c), types[c])
    return _keep(df, cond)


def filter_positive_amounts(df: DataFrame, columns=("fare_amount", "trip_distance", "total_amount")) -> DataFrame:
    """Rows whose given amounts all exceed 0; NULL, NaN and infinities fail."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = F.lit(True)
    for c in columns:
        cond = cond & (measure_of(F.col(c), types[c]) > 0)
    return _keep(df, cond)


def route_by_class(raw: DataFrame, cab_type: str) -> DataFrame:
    """One vehicle class's rows of a raw table holding all classes."""
    return raw.filter(F.col("cab_type") == cab_type)


def union_classes(*conformed: DataFrame) -> DataFrame:
    """Bag union of conformed classes, columns bound by name."""
    out = conformed[0]
    for df in conformed[1:]:
        out = out.unionByName(df)
    return out


def project_trips(df: DataFrame) -> DataFrame:
    """The business columns of the trip layout, in their fixed order."""
    return df.select(*TRIP_COLUMNS)


def valid_trips(conformed: DataFrame, **bounds) -> DataFrame:
    """Rows in the pickup window, chronological, 1 to 300 minutes long, with known zones.

    The four tests are one filter, so Spark evaluates them in a single pass
    before any shuffle.
    """
    return _keep(conformed, validity(**bounds))


def _survivor_order(extra: tuple[str, ...] = ()) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in extra + SURVIVOR_ORDER]


def dedupe_trips(trips: DataFrame, per_period: bool = True) -> DataFrame:
    """One row per (cab_type, pickup_at, dropoff_at, pickup_zone_id[, file period]).

    The survivor is the first row by the remaining columns, ascending with
    NULLs last, so the result does not depend on partitioning and a second
    application changes nothing. Across periods (``per_period=False``) the
    earliest file wins.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so a key with millions of copies sends one row per map task.
    """
    if per_period:
        key, order = TRIP_KEY + PERIOD_COLUMNS, _survivor_order()
    else:
        key, order = TRIP_KEY, _survivor_order(PERIOD_COLUMNS)
    # Spark sorts by a short prefix of the first key column, so the one with the most values comes first.
    w = Window.partitionBy("pickup_at", *[k for k in key if k != "pickup_at"]).orderBy(*order)
    return trips.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def assign_trip_id(trips: DataFrame) -> DataFrame:
    """Add ``trip_id``: MD5 hex of the key and the file period, stable across runs."""
    return trips.withColumn("trip_id", trip_id_digest(*(TRIP_KEY + PERIOD_COLUMNS)))


def period_filter(periods) -> Column:
    """Rows of the given file periods.

    One hash-set membership test on ``file_year * 100 + file_month``: it
    references each period column once (they may be derived per row from the
    file name) and, on a table partitioned by period, prunes partitions.
    """
    codes = sorted({int(y) * 100 + int(m) for y, m in periods})
    return (F.col("file_year") * 100 + F.col("file_month")).isin(codes)


def clean(raw, periods=None, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Raw rows of the given periods to the trip table (lazy, no write).

    ``raw`` is one raw DataFrame or a mapping of class name to raw rows.
    """
    from tripline.schemas import normalize_periods

    if periods is not None:
        cond = period_filter(normalize_periods(periods))
        raw = {k: v.filter(cond) for k, v in raw.items()} if isinstance(raw, Mapping) else raw.filter(cond)
    trips = dedupe_trips(valid_trips(conform_all(raw)))
    stamp = F.current_timestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp")
    return trips.select(
        *TRIP_COLUMNS,
        trip_id_digest(*(TRIP_KEY + PERIOD_COLUMNS)).alias("trip_id"),
        stamp.alias("loaded_at"),
    )
