"""Tables for planning supply: demand by borough, bases that fall behind, and features for forecasting.

All three aggregate trips before any join or window, so these see at most a
row per zone or base and hour, whatever the number of trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.functions import day_of_week, hour_of_day, round_half_up

#: Hours before a row that its weekly features look back on.
WEEK = 168


def borough_demand_profile(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue, mean fare and surge index per pickup borough, class, weekday and hour.

    The surge index compares a slot's mean fare with the class's mean fare
    over all boroughs. Pickup zones without a borough in `zones` form groups
    with borough NULL. For-hire trips carry no amounts: their revenue is 0,
    their fare and surge index are NULL.
    """
    exact = lambda name: F.sum(F.col(name).cast("decimal(28,10)"))
    slot = ("cab_type", "day_of_week", "hour_of_day")
    by_zone = trips.groupBy(
        "pickup_zone_id",
        "cab_type",
        day_of_week("pickup_at").alias("day_of_week"),
        hour_of_day("pickup_at").alias("hour_of_day"),
    ).agg(
        F.count("*").alias("trips"),
        exact("total_amount").alias("revenue"),
        exact("fare_amount").alias("fares"),
        F.count("fare_amount").alias("fare_trips"),
    )
    boroughs = zones.select(F.col("LocationID").alias("pickup_zone_id"), F.col("Borough").alias("borough"))
    totals = by_zone.join(boroughs, "pickup_zone_id", "left").groupBy("borough", *slot).agg(
        F.sum("trips").alias("trip_count"),
        *(F.sum(c).cast("decimal(24,10)").alias(c) for c in ("revenue", "fares")),
        F.sum("fare_trips").cast("decimal(12,0)").alias("fare_trips"),
    )
    mean = F.when(F.col("fare_trips") > 0, F.col("fares") / F.col("fare_trips"))
    of_class = Window.partitionBy("cab_type")
    baseline = F.sum("fares").over(of_class).cast("double") / F.nullif(F.sum("fare_trips").over(of_class), F.lit(0)).cast("double")
    return totals.select(
        "borough",
        *slot,
        "trip_count",
        F.round(F.coalesce("revenue", F.lit(0)), 2).cast("decimal(18,2)").alias("total_revenue"),
        F.round(mean, 2).cast("decimal(18,2)").alias("avg_fare"),
        round_half_up(F.try_divide(mean.cast("double"), baseline), 3).alias("surge_index"),
    )


def underperforming_bases(daily: DataFrame, periods, share: float = 0.5) -> DataFrame:
    """Monthly trips of every for-hire base, flagged where they are below `share` of its usual number.

    `daily` holds (dispatching_base_num, trip_date, trip_count); only dates in
    the months `periods` (year, month) count. A base has a row for each of
    these from its first one with trips on, also when it stopped serving any.
    usual_trips is the mean of its earlier rows, NULL in the first.
    """
    months = F.array(*(F.lit(dt.date(year, month, 1)) for year, month in sorted(set(periods))))
    monthly = (
        daily.withColumn("trip_month", F.trunc("trip_date", "month").cast("date"))
        .where(F.array_contains(months, F.col("trip_month")))
        .groupBy("dispatching_base_num", "trip_month")
        .agg(F.sum("trip_count").alias("trip_count"))
    )
    # One row per base with all its months, at most as many as there are periods.
    found = monthly.groupBy("dispatching_base_num").agg(
        F.map_from_entries(F.collect_list(F.struct("trip_month", "trip_count"))).alias("counts"),
        F.min("trip_month").alias("first"),
    )
    rows = found.select(
        "dispatching_base_num", "counts", F.explode(F.filter(months, lambda m: m >= F.col("first"))).alias("trip_month")
    ).select(
        "dispatching_base_num", "trip_month", F.coalesce(F.try_element_at("counts", "trip_month"), F.lit(0)).alias("trip_count")
    )
    earlier = Window.partitionBy("dispatching_base_num").orderBy("trip_month").rowsBetween(Window.unboundedPreceding, -1)
    usual = F.avg("trip_count").over(earlier)
    return rows.withColumn("usual_trips", usual).withColumn(
        "underperforming", F.coalesce(F.col("trip_count") < share * F.col("usual_trips"), F.lit(False))
    )


def demand_features(zone_demand: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """A row per pickup zone and hour from `first` to `last`, with calendar and past-demand features.

    `zone_demand` holds (pickup_zone_id, trip_date, hour_of_day, trip_count);
    hours that it lacks had no trips, and zones without any in the span get
    no rows. Features only look at earlier hours and are NULL where these
    begin before the span.
    """
    known = (
        zone_demand.where(F.col("trip_date").between(F.lit(first), F.lit(last)))
        .groupBy("pickup_zone_id", "trip_date", "hour_of_day")
        .agg(F.sum("trip_count").alias("known"))
    )
    days = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("trip_date")
    hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day")
    grid = known.select("pickup_zone_id").distinct().select("pickup_zone_id", days).select("*", hours)
    series = grid.join(known, ["pickup_zone_id", "trip_date", "hour_of_day"], "left").select(
        "pickup_zone_id",
        "trip_date",
        "hour_of_day",
        day_of_week("trip_date").alias("day_of_week"),
        F.coalesce("known", F.lit(0)).cast("bigint").alias("trip_count"),
    )
    in_order = Window.partitionBy("pickup_zone_id").orderBy("trip_date", "hour_of_day")
    ago = lambda hours_back: F.lag("trip_count", hours_back).over(in_order)
    return series.select(
        "*",
        ago(24).alias("trips_1d_ago"),
        ago(WEEK).alias("trips_7d_ago"),
        _whole_week(F.avg("trip_count"), in_order).alias("avg_trips_7d"),
    )


def _whole_week(value: Column, in_order) -> Column:
    """`value` over the week before a row, NULL where the series has no whole week yet."""
    before = in_order.rowsBetween(-WEEK, -1)
    return F.when(F.count("*").over(before) == WEEK, value.over(before))
