"""Questions answered from the stored summary tables.

Every ordering names a full key after its measure, so a top-k cut is the
same rows on every run; Spark executes ``orderBy().limit()`` as a per-partition
top-k followed by a merge of at most ``k`` rows per partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.functions import day_of_week, round_half_up


def slice_summary(
    zone_demand: DataFrame,
    weekday: int = 1,
    hours: tuple[int, int] = (7, 9),
    dates: tuple[dt.date | None, dt.date | None] = (None, None),
) -> DataFrame:
    """Stored zone demand rows on one weekday (Sunday 0), in an hour and date range."""
    cond = (day_of_week("trip_date") == weekday) & F.col("hour_of_day").between(*hours)
    lo, hi = dates
    if lo is not None:
        cond = cond & (F.col("trip_date") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("trip_date") <= F.lit(hi))
    return zone_demand.filter(cond)


def busiest_zones(
    zone_demand: DataFrame, weekday: int = 1, hours: tuple[int, int] = (7, 9), k: int = 10
) -> DataFrame:
    """Top ``k`` zones by mean hourly trips over the stored rows of a weekday's hours.

    Hours without a row do not lower the mean. avg_trips is rounded half away
    from zero to 2 decimals.
    """
    rows = slice_summary(zone_demand, weekday, hours)
    return (
        rows.groupBy("pickup_zone_id")
        .agg(F.avg("trip_count").alias("_avg"))
        .select("pickup_zone_id", round_half_up("_avg", 2).alias("avg_trips"))
        .orderBy(F.col("avg_trips").desc_nulls_last(), F.col("pickup_zone_id").asc())
        .limit(k)
    )


def surge_by_hour(fare_profile: DataFrame, cab_type: str = "yellow", weekday: int = 5) -> DataFrame:
    """Hour, mean fare and surge of one class on one weekday, highest surge first (NULL first)."""
    return (
        fare_profile.filter((F.col("cab_type") == cab_type) & (F.col("day_of_week") == weekday))
        .select("hour_of_day", "avg_fare", "surge_index")
        .orderBy(F.col("surge_index").desc_nulls_first(), F.col("hour_of_day").asc())
    )


def top_bases(base_rank: DataFrame, date: dt.date = dt.date(2023, 7, 4), k: int = 5) -> DataFrame:
    """The first ``k`` bases by stored rank on one date: a cut at k rows, not at rank k."""
    return (
        base_rank.filter(F.col("trip_date") == F.lit(date))
        .select("dispatching_base_num", "trip_count", "revenue_rank")
        .orderBy(F.col("revenue_rank").asc_nulls_last(), F.col("dispatching_base_num").asc())
        .limit(k)
    )
