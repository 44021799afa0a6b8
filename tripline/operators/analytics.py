"""Analyses on top of the summaries: demand forecast, demand consistency and
surge predictability.

All three work on aggregated rows (zone-hours, or weekly fare slots), never on
single trips, and fill hours without trips with zeros arithmetically: the
number of dates in a zone's active span is computed, not generated, so no
dense calendar grid is ever materialized.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.functions import day_of_week, hour_of_day, round_half_up, trip_date
from tripline.operators.summaries import summary_input
from tripline.schemas import METERED_CLASSES


def _weekday_dates(first: Column, last: Column, weekday: Column) -> Column:
    """How many dates in ``[first, last]`` fall on ``weekday`` (Sunday 0)."""
    span = F.datediff(last, first)
    offset = F.pmod(weekday - day_of_week(first), F.lit(7))
    return F.when(offset > span, F.lit(0)).otherwise(F.floor((span - offset) / 7) + 1).cast("int")


def demand_forecast(zone_demand: DataFrame) -> DataFrame:
    """Expected trips per zone, weekday and hour: the zero-filled seasonal mean.

    The history runs from the first to the last date of the whole summary, so
    that a zone served once isn't expected to be served every week; every date
    of that span on the slot's weekday counts, with hours that have no row
    counting as zero trips. Columns: pickup_zone_id, day_of_week,
    hour_of_day, history_days, observed_hours, total_trips, forecast_trips.
    """
    slots = zone_demand.groupBy(
        "pickup_zone_id", day_of_week("trip_date").alias("day_of_week"), "hour_of_day"
    ).agg(
        F.count(F.lit(1)).alias("observed_hours"),
        F.sum("trip_count").alias("total_trips"),
    )
    first, last = zone_demand.agg(F.min("trip_date"), F.max("trip_date")).first()
    days = _weekday_dates(F.lit(first).cast("date"), F.lit(last).cast("date"), F.col("day_of_week"))
    return slots.select(
        "pickup_zone_id",
        "day_of_week",
        "hour_of_day",
        days.alias("history_days"),
        "observed_hours",
        "total_trips",
        round_half_up(F.col("total_trips") / days, 4).cast("double").alias("forecast_trips"),
    )


def zone_demand_consistency(zone_demand: DataFrame) -> DataFrame:
    """Zones ranked by how steady their hourly demand is across dates.

    For each zone and hour of day, the coefficient of variation of trips over
    every date from the first to the last of the whole summary (missing hours
    count as zero), so that a zone served once is not taken for a steady one;
    a zone's score is the mean over its hours. Lower is steadier; rank 1 is the most
    consistent zone. The final ranking runs over one row per zone.
    """
    per_hour = zone_demand.groupBy("pickup_zone_id", "hour_of_day").agg(
        F.sum("trip_count").cast("double").alias("s1"),
        F.sum(F.col("trip_count") * F.col("trip_count")).cast("double").alias("s2"),
    )
    span = zone_demand.agg(F.datediff(F.max("trip_date"), F.min("trip_date")) + 1).first()[0]
    stats = per_hour.withColumn("span_days", F.lit(span).cast("int"))
    n = F.col("span_days")
    mean = F.col("s1") / n
    var = F.greatest(F.col("s2") / n - mean * mean, F.lit(0.0))
    cv = F.sqrt(var) / mean
    per_zone = stats.groupBy("pickup_zone_id").agg(
        F.max("span_days").alias("span_days"),
        F.avg(mean).alias("mean_hourly_trips"),
        F.avg(cv).alias("demand_cv"),
    )
    order = Window.orderBy(F.col("demand_cv").asc_nulls_last(), F.col("pickup_zone_id").asc())
    return per_zone.withColumn("consistency_rank", F.rank().over(order).cast("int"))


def surge_predictability(trips: DataFrame, prior_profile: DataFrame | None = None) -> DataFrame:
    """Fare slots ranked by how stable their weekly surge index is.

    Each (class, weekday, hour) slot gets one surge value per week: that
    week's mean slot fare over the class's trip-weighted mean fare. The
    spread of those weekly values (sample standard deviation) measures
    predictability; rank 1 is the most predictable slot. The stored surge of
    the prior profile is attached for comparison when given.
    """
    rows = summary_input(trips, METERED_CLASSES, "fare_amount")
    date = trip_date("pickup_at")
    weekly = rows.groupBy(
        "cab_type",
        day_of_week("pickup_at").alias("day_of_week"),
        hour_of_day("pickup_at").alias("hour_of_day"),
        F.date_sub(date, day_of_week("pickup_at")).alias("week_start"),
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("fare_amount").alias("fare_sum"))
    per_class = Window.partitionBy("cab_type")
    baseline = F.sum("fare_sum").over(per_class) / F.sum("n").over(per_class)
    weekly = weekly.withColumn("surge", (F.col("fare_sum") / F.col("n")) / baseline)
    stats = weekly.groupBy("cab_type", "day_of_week", "hour_of_day").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.sum("n").alias("trip_count"),
        F.avg("surge").alias("mean_surge"),
        F.stddev_samp("surge").alias("surge_stddev"),
    )
    if prior_profile is not None:
        prior = prior_profile.select(
            "cab_type", "day_of_week", "hour_of_day",
            F.col("surge_index").cast("double").alias("prior_surge_index"),
        )
        stats = stats.join(prior, ["cab_type", "day_of_week", "hour_of_day"], "left")
    order = Window.orderBy(
        F.col("surge_stddev").asc_nulls_last(),
        F.col("cab_type"),
        F.col("day_of_week"),
        F.col("hour_of_day"),
    )
    return stats.withColumn("predictability_rank", F.rank().over(order).cast("int"))
