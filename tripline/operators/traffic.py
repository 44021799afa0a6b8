"""Where trips go, how many vehicles they keep busy, and when there are none."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.operators.clean import wall_clock
from tripline.schemas import CLASSES

#: Times are counted in microseconds from here, without any time zone.
ORIGIN = dt.datetime(2000, 1, 1)
HOUR = 3_600_000_000


def _micros(time: Column) -> Column:
    return ((time - wall_clock(ORIGIN)).cast("decimal(24,6)") * 1_000_000).cast("bigint")


def zone_flows(trips: DataFrame) -> DataFrame:
    """Trips between each pair of pickup and dropoff zones that has any; direction matters.

    return_trips counts the opposite direction. pickup_share is the pair's
    share of all trips from its pickup zone. median_duration_min is the
    smallest duration that at least half of the pair's trips don't exceed.
    Durations are whole seconds up to five hours, so the exact median keeps
    at most 18,000 counts a pair, however many trips there are.
    """
    pairs = trips.groupBy("pickup_zone_id", "dropoff_zone_id").agg(
        F.count("*").alias("trip_count"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY trip_duration_min)").alias("median_duration_min"),
    )
    a, b = F.col("pickup_zone_id"), F.col("dropoff_zone_id")
    road = Window.partitionBy(F.least(a, b), F.greatest(a, b))
    back = F.when(a == b, F.col("trip_count")).otherwise(F.sum("trip_count").over(road) - F.col("trip_count"))
    return pairs.select(
        "pickup_zone_id",
        "dropoff_zone_id",
        "trip_count",
        back.alias("return_trips"),
        (F.col("trip_count") / F.sum("trip_count").over(Window.partitionBy("pickup_zone_id"))).alias("pickup_share"),
        "median_duration_min",
    )


def vehicles_in_use(trips: DataFrame) -> DataFrame:
    """Per class, date and hour with a vehicle in use: the most at one instant, and their minutes in that hour.

    A trip keeps one vehicle busy from its pickup up to, not including, its
    dropoff. Trips are cut at full hours, so that each hour is worked out on
    its own, from one row per instant at which the number changes.
    """
    start, end = _micros(F.col("pickup_at")), _micros(F.col("dropoff_at"))
    times = trips.select("cab_type", start.alias("start"), end.alias("end")).where("start < end")
    hours = F.sequence(F.floor(F.col("start") / HOUR), F.floor((F.col("end") - 1) / HOUR))
    parts = times.select("cab_type", "start", "end", F.explode(hours).alias("hour")).select(
        "cab_type",
        "hour",
        F.greatest("start", F.col("hour") * HOUR).alias("start"),
        F.least("end", (F.col("hour") + 1) * HOUR).alias("end"),
    )
    change = lambda at, by: F.struct(F.col(at).alias("at"), F.lit(by).alias("by"), (F.col(at) * -by).alias("used"))
    changes = (
        parts.select("cab_type", "hour", F.inline(F.array(change("start", 1), change("end", -1))))
        .groupBy("cab_type", "hour", "at")
        .agg(F.sum("by").alias("by"), F.sum(F.col("used").cast("decimal(38,0)")).alias("used"))
    )
    so_far = Window.partitionBy("cab_type", "hour").orderBy("at")
    busy = changes.withColumn("vehicles", F.sum("by").over(so_far)).groupBy("cab_type", "hour")
    since = F.timestamp_add("HOUR", F.col("hour"), wall_clock(ORIGIN))
    return busy.agg(F.max("vehicles").alias("peak_vehicles"), F.sum("used").alias("used")).select(
        "cab_type",
        F.to_date(since).alias("trip_date"),
        F.hour(since).alias("hour_of_day"),
        "peak_vehicles",
        (F.col("used").cast("double") / (HOUR / 60)).alias("vehicle_minutes"),
    )


def coverage_gaps(trips: DataFrame, first: dt.date, last: dt.date, classes: Sequence[str] = CLASSES) -> DataFrame:
    """Each unbroken run of hours from ``first`` to ``last`` in which a class has no pickup, as long as it can be.

    A class without any trip has one row that covers all hours. At most one
    row per class and hour is compared, however many trips there are.
    """
    start = dt.datetime.combine(first, dt.time())
    hours = ((last - first).days + 1) * 24
    hour = F.floor((_micros(F.col("pickup_at")) - _micros(wall_clock(start))) / HOUR)
    met = trips.select("cab_type", hour.alias("hour")).where(F.col("hour").between(0, hours - 1) & F.col("cab_type").isin(list(classes)))
    ends = trips.sparkSession.createDataFrame([(c, h) for c in classes for h in (-1, hours)], "cab_type string, hour bigint")
    after = F.lead("hour").over(Window.partitionBy("cab_type").orderBy("hour"))
    runs = met.distinct().unionByName(ends).withColumn("gap_hours", after - F.col("hour") - 1).where("gap_hours > 0")
    return runs.select("cab_type", F.timestamp_add("HOUR", F.col("hour") + 1, wall_clock(start)).alias("gap_start"), "gap_hours")
