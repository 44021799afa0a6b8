"""The three summary tables and their building blocks.

Each summary is one hash aggregation over the trip table with map-side
partial aggregation, so a hot key (one base with a tenth of all trips) is
combined inside every map task before the shuffle. The fare profile and its
class baseline come from the same scan: the baseline is derived from slot
sums and counts instead of a second pass over the trips.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.functions import (
    day_of_week,
    guarded_ratio,
    hour_of_day,
    null_defaults,
    round_half_up,
    trip_date,
)
from tripline.schemas import METERED_CLASSES, PERIOD_COLUMNS, ZONE_DEMAND

SLOT_KEY = ("cab_type", "day_of_week", "hour_of_day")


def summary_input(trips: DataFrame, classes, required: str) -> DataFrame:
    """Trips of the given classes whose ``required`` column is not NULL."""
    return trips.filter(F.col("cab_type").isin(list(classes)) & F.col(required).isNotNull())


# Amounts are added as decimals, so that no sum, and no rounded mean, depends on the order of the rows.
# An amount of a trillion or more does not fit and counts as missing.
EXACT = "decimal(28,16)"


def _tip_share() -> Column:
    return F.when(F.col("tip_amount").isNotNull(), guarded_ratio("tip_amount", "fare_amount"))


def _with_fare(column: str) -> Column:
    return F.when(F.col("fare_amount").isNotNull(), F.col(column))


def _measured() -> dict[str, Column]:
    """What the summaries take means of, per trip."""
    return {
        "fare": F.col("fare_amount"),
        "distance": F.col("trip_distance"),
        "tip_share": _tip_share(),
        "tip": _with_fare("tip_amount"),
        "duration": _with_fare("trip_duration_min"),
        "total": F.col("total_amount"),
    }


def _sums(measures: Sequence[str]) -> list[Column]:
    """Trips, and the sum and count of each measure, over trips."""
    out = [F.count(F.lit(1)).alias("trip_count")]
    for m in measures:
        value = _measured()[m].try_cast(EXACT)
        out += [F.sum(value).alias(f"{m}_sum"), F.count(value).alias(f"{m}_n")]
    return out


def _rolled_up(measures: Sequence[str]) -> list[Column]:
    """What ``_sums`` gives, from rows that already hold such sums."""
    columns = ["trip_count"] + [f"{m}_{part}" for m in measures for part in ("sum", "n")]
    return [F.sum(c).alias(c) for c in columns]


def _mean(measure: str) -> Column:
    """The mean to 16 decimals, NULL without values."""
    return F.try_divide(F.col(f"{measure}_sum"), F.col(f"{measure}_n"))


def trip_totals(trips: DataFrame) -> DataFrame:
    """Exact partial sums from which all three summaries can be rolled up, in one pass over the trips.

    One row per file period, class, date and, for yellow and green, pickup
    zone and hour or, for for-hire vehicles, dispatching base. Everything is
    added up before the shuffle, so a busy base or zone sends one row per task.
    """
    metered = F.col("cab_type").isin(list(METERED_CLASSES))
    return trips.groupBy(
        *PERIOD_COLUMNS,
        "cab_type",
        trip_date("pickup_at").alias("trip_date"),
        F.when(metered, F.col("pickup_zone_id")).alias("pickup_zone_id"),
        F.when(metered, hour_of_day("pickup_at")).alias("hour_of_day"),
        F.when(~metered, F.col("dispatching_base_num")).alias("dispatching_base_num"),
    ).agg(*_sums(list(_measured())))


ZONE_MEASURES = ("fare", "distance", "tip_share")
SLOT_MEASURES = ("fare", "tip", "duration")


def _zone_demand(summed: DataFrame) -> DataFrame:
    return summed.select(
        *ZONE_DEMAND.key,
        "trip_count",
        round_half_up(_mean("fare"), 2, 10).alias("avg_fare"),
        round_half_up(_mean("distance"), 2, 10).alias("avg_distance"),
        round_half_up(_mean("tip_share"), 4, 10).alias("avg_tip_pct"),
    )


def zone_demand_trend(trips: DataFrame) -> DataFrame:
    """Hourly demand per pickup zone and date, yellow and green pooled.

    trip_count, avg_fare and avg_distance (2 dp) and avg_tip_pct, the mean of
    per-trip tip/fare over trips with a positive fare and a tip (4 dp).
    Hours without trips have no row. A mean of 100 million or more is NULL.
    """
    rows = summary_input(trips, METERED_CLASSES, "pickup_zone_id")
    key = (F.col("pickup_zone_id"), trip_date("pickup_at").alias("trip_date"), hour_of_day("pickup_at").alias("hour_of_day"))
    return _zone_demand(rows.groupBy(*key).agg(*_sums(ZONE_MEASURES)))


def zone_totals(trips: DataFrame) -> DataFrame:
    """The part of ``trip_totals`` that zone demand needs, with half as many exact sums."""
    rows = summary_input(trips, METERED_CLASSES, "pickup_zone_id")
    key = (F.col("pickup_zone_id"), trip_date("pickup_at").alias("trip_date"), hour_of_day("pickup_at").alias("hour_of_day"))
    return rows.groupBy(*PERIOD_COLUMNS, "cab_type", *key).agg(*_sums(ZONE_MEASURES))


def zone_demand_from_totals(totals: DataFrame) -> DataFrame:
    """``zone_demand_trend`` from ``trip_totals`` or ``zone_totals``."""
    rows = summary_input(totals, METERED_CLASSES, "pickup_zone_id")
    return _zone_demand(rows.groupBy(*ZONE_DEMAND.key).agg(*_rolled_up(ZONE_MEASURES)))


def _slot_sums(trips: DataFrame) -> DataFrame:
    """Per (class, weekday, hour): counts and sums for the fare profile, one scan."""
    rows = summary_input(trips, METERED_CLASSES, "fare_amount")
    return rows.groupBy(
        "cab_type",
        day_of_week("pickup_at").alias("day_of_week"),
        hour_of_day("pickup_at").alias("hour_of_day"),
    ).agg(*_sums(SLOT_MEASURES))


def fare_slot_stats(trips: DataFrame) -> DataFrame:
    """Trip count and unrounded mean fare, tip and duration per class, weekday and hour."""
    return _slot_sums(trips).select(
        *SLOT_KEY,
        "trip_count",
        _mean("fare").cast("double").alias("avg_fare"),
        _mean("tip").cast("double").alias("avg_tip_amount"),
        _mean("duration").cast("double").alias("avg_duration_min"),
    )


def class_baseline_fare(trips: DataFrame) -> DataFrame:
    """Mean fare per class over all its trips, each trip weighing the same."""
    summed = summary_input(trips, METERED_CLASSES, "fare_amount").groupBy("cab_type").agg(*_sums(["fare"]))
    return summed.select("cab_type", _mean("fare").cast("double").alias("baseline_fare"))


def join_class_baseline(slots: DataFrame, baseline: DataFrame) -> DataFrame:
    """Attach each slot's class baseline; the baseline has one row per class."""
    return slots.join(F.broadcast(baseline), "cab_type", "inner")


def _fare_profile(slots: DataFrame) -> DataFrame:
    per_class = Window.partitionBy("cab_type")
    baseline = F.try_divide(F.sum("fare_sum").over(per_class), F.sum("fare_n").over(per_class)).cast("double")
    return slots.select(
        *SLOT_KEY,
        "trip_count",
        round_half_up(_mean("fare"), 2).alias("avg_fare"),
        round_half_up(_mean("tip"), 2).alias("avg_tip_amount"),
        round_half_up(_mean("duration"), 1).alias("avg_duration_min"),
        round_half_up(guarded_ratio_nonzero(_mean("fare").cast("double"), baseline), 3).alias("surge_index"),
    )


def hourly_fare_profile(trips: DataFrame) -> DataFrame:
    """Fare, tip, duration and surge index per class, weekday and hour.

    surge_index = unrounded slot mean fare / class baseline (3 dp), NULL when
    the baseline is 0. The baseline is the trip-weighted class mean, derived
    here from the slot sums (at most 336 rows) rather than a second scan.
    """
    return _fare_profile(_slot_sums(trips))


def fare_profile_from_totals(totals: DataFrame) -> DataFrame:
    """``hourly_fare_profile`` from ``trip_totals``; trips without a fare don't count."""
    rows = totals.where(F.col("cab_type").isin(list(METERED_CLASSES)) & (F.col("fare_n") > 0))
    slots = rows.withColumn("trip_count", F.col("fare_n")).groupBy(
        "cab_type", day_of_week("trip_date").alias("day_of_week"), "hour_of_day"
    )
    return _fare_profile(slots.agg(*_rolled_up(SLOT_MEASURES)))


def guarded_ratio_nonzero(num, den):
    """``num / den``, NULL when ``den`` is 0 or NULL."""
    den = F.col(den) if isinstance(den, str) else den
    num = F.col(num) if isinstance(num, str) else num
    return F.when(den != 0, F.try_divide(num, den))


def _base_days(summed: DataFrame) -> DataFrame:
    return summed.select(
        "dispatching_base_num",
        "trip_date",
        "trip_count",
        round_half_up(null_defaults("total_sum", 0), 2).alias("total_revenue"),
        round_half_up(null_defaults(_mean("total"), 0), 2).alias("avg_fare"),
    )


def base_daily_totals(trips: DataFrame) -> DataFrame:
    """Per for-hire base and date: trips, revenue and mean total, NULL sums as 0."""
    rows = summary_input(trips, ("fhv",), "dispatching_base_num")
    return _base_days(rows.groupBy("dispatching_base_num", trip_date("pickup_at").alias("trip_date")).agg(*_sums(["total"])))


def _ranked(daily: DataFrame) -> DataFrame:
    w = Window.partitionBy("trip_date").orderBy(F.col("trip_count").desc())
    return daily.withColumn("revenue_rank", F.rank().over(w).cast("int"))


def driver_revenue_rank(trips: DataFrame) -> DataFrame:
    """Daily base totals ranked within each date by trip count, ties sharing a rank.

    The window runs over the aggregated rows, one per base and date, so each
    date's partition holds at most the number of bases.
    """
    return _ranked(base_daily_totals(trips))


def base_rank_from_totals(totals: DataFrame) -> DataFrame:
    """``driver_revenue_rank`` from ``trip_totals``."""
    rows = summary_input(totals, ("fhv",), "dispatching_base_num")
    return _ranked(_base_days(rows.groupBy("dispatching_base_num", "trip_date").agg(*_rolled_up(["total"]))))


def _money(column: str):
    """A sum of dollars, rounded half away from zero to cents; NULL if 16 digits before the point don't hold it."""
    return round_half_up(F.coalesce(F.sum(F.col(column).try_cast(EXACT)), F.lit(0)), 2)


def monthly_zone_revenue(trips: DataFrame) -> DataFrame:
    """Trips and revenue per pickup zone and calendar month; for-hire trips carry no amounts and stay out."""
    taxis = trips.where(F.col("cab_type").isin("yellow", "green"))
    month = F.trunc(F.to_date("pickup_at"), "month")
    return taxis.groupBy("pickup_zone_id", month.alias("trip_month")).agg(
        F.count("*").alias("trip_count"), _money("total_amount").alias("total_revenue"), _money("fare_amount").alias("fare_revenue")
    )


def peak_revenue_windows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickup zones and hours of the day, all dates pooled, ranked by revenue.

    The ranking runs over at most 24 rows per zone, whatever the number of trips.
    """
    taxis = trips.where(F.col("cab_type").isin("yellow", "green"))
    totals = taxis.groupBy("pickup_zone_id", F.hour("pickup_at").alias("hour_of_day")).agg(
        F.count("*").alias("trip_count"), _money("total_amount").alias("total_revenue")
    )
    names = zones.select(F.col("LocationID").alias("pickup_zone_id"), F.col("Borough").alias("borough"), F.col("Zone").alias("zone_name"))
    return totals.join(names, "pickup_zone_id", "left").select(
        F.col("pickup_zone_id").cast("int").alias("pickup_zone_id"), "hour_of_day", "borough", "zone_name", "trip_count", "total_revenue",
        F.rank().over(Window.orderBy(F.desc("total_revenue"))).alias("revenue_rank"),
    )
