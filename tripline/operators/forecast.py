"""Hourly demand forecasts per pickup zone, from a model that is one stored table."""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT = ("pickup_zone_id", "day_of_week", "hour_of_day")
#: How many weeks of its own a zone's slot needs to count as much as the pattern of all zones.
TRUST = (1, 4, 16, 64, 1024)
#: How far a forecast follows the zone's last seven days instead of its long-run level.
RECENCY = (0.0, 0.15, 0.3, 0.5, 0.75, 1.0)
#: Used where there is no month to choose by.
UNTRIED = (16, 0.3)


def slot_rates(history: DataFrame) -> DataFrame:
    """(zone, weekday, hour, weeks, own_rate, shared_rate, zone_rate): mean trips of a zone's slots.

    own_rate is the slot's own mean. shared_rate is what the zone's mean over
    all slots, zone_rate, gives with the pattern that all zones share.
    """
    slots = history.groupBy(*SLOT).agg(F.count("*").alias("weeks"), F.sum("trip_count").alias("trips"))
    zones = slots.groupBy("pickup_zone_id").agg((F.sum("trips") / F.sum("weeks")).alias("zone_rate"))
    shared = slots.groupBy("day_of_week", "hour_of_day").agg(F.sum("trips").alias("trips"), F.sum("weeks").alias("weeks"))
    everything = Window.partitionBy()  # at most 168 rows
    mean = F.sum("trips").over(everything) / F.sum("weeks").over(everything)
    ratio = F.coalesce(F.try_divide(F.col("trips") / F.col("weeks"), mean), F.lit(1.0))
    pattern = shared.select("day_of_week", "hour_of_day", ratio.alias("pattern"))
    joined = slots.join(zones, "pickup_zone_id").join(F.broadcast(pattern), ["day_of_week", "hour_of_day"])
    return joined.select(
        *SLOT, "weeks", (F.col("trips") / F.col("weeks")).alias("own_rate"),
        (F.col("zone_rate") * F.col("pattern")).alias("shared_rate"), "zone_rate",
    )


def _usual(trust: float) -> Column:
    return (F.col("weeks") * F.col("own_rate") + trust * F.col("shared_rate")) / (F.col("weeks") + trust)


def _expected(usual: Column, recency: Column) -> Column:
    """The usual trips of a slot, scaled towards the level of the last seven days; that level itself in a zone without history."""
    recent = F.coalesce("avg_trips_7d", "zone_rate")
    scaled = usual * (1 - recency + recency * recent / F.col("zone_rate"))
    return F.when(F.col("zone_rate") > 0, scaled).otherwise(F.coalesce(recency * F.col("avg_trips_7d"), F.lit(0.0)))


def train(features: DataFrame, before: dt.date) -> DataFrame:
    """The model: (zone, weekday, hour, usual_trips, zone_rate, recency) from all rows of ``features`` before a date.

    How much to trust a slot's own mean, and how far to follow the last
    seven days, is chosen by the squared error in the last month before that
    date, of models that did not see that month. All choices are tried in
    one pass. ``features`` is what ``planning.demand_features`` gives.
    """
    history = features.where(F.col("trip_date") < F.lit(before))
    month = (before.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    seen = slot_rates(history.where(F.col("trip_date") < F.lit(month)))
    tried = history.where(F.col("trip_date") >= F.lit(month)).join(seen, list(SLOT))
    choices = list(product(TRUST, RECENCY))
    errors = tried.agg(
        *[F.sum(F.pow(_expected(_usual(t), F.lit(r)) - F.col("trip_count"), 2)).alias(f"e{i}") for i, (t, r) in enumerate(choices)]
    ).first()
    trust, recency = UNTRIED if errors[0] is None else choices[min(range(len(choices)), key=lambda i: errors[i])]
    return slot_rates(history).select(*SLOT, _usual(trust).alias("usual_trips"), "zone_rate", F.lit(float(recency)).alias("recency"))


def forecast(features: DataFrame, model: DataFrame) -> DataFrame:
    """(zone, date, hour, trip_count, predicted_trips) for every row of ``features``; only past demand counts.

    A zone or slot that the model doesn't know is expected to go on as in the last seven days.
    """
    known = features.join(model, list(SLOT), "left").withColumn("zone_rate", F.coalesce("zone_rate", F.lit(0.0)))
    return known.select(
        "pickup_zone_id", "trip_date", "hour_of_day", "trip_count",
        _expected(F.col("usual_trips"), F.coalesce("recency", F.lit(1.0))).alias("predicted_trips"),
    )
