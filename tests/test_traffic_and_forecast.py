"""Vehicles in use, coverage gaps and demand forecasts on made-up trips and on the given tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from support import data_dir
from tripline.operators import forecast, traffic
from tripline.plans import queries


def trips_of(spark, spans):
    return spark.createDataFrame([(c, a, b) for c, a, b in spans], "cab_type string, pickup_at timestamp_ntz, dropoff_at timestamp_ntz")


def test_vehicles_in_use_equal_a_count_at_every_instant(spark):
    draw, day = random.Random(9), dt.datetime(2023, 3, 12)
    spans = [("fhv", day.replace(hour=8, minute=50), day.replace(hour=9, minute=10)), ("fhv", day.replace(hour=9, minute=10), day.replace(hour=9, minute=20))]
    for _ in range(150):
        start = day + dt.timedelta(seconds=draw.randrange(0, 90_000, 300), microseconds=draw.choice([0, 1, 999_999]))
        spans.append(("green", start, start + dt.timedelta(seconds=draw.choice([60, 600, 3600, 18_000]))))
    want = {}
    for cab in ("fhv", "green"):
        mine = [(a, b) for c, a, b in spans if c == cab]
        for k in range(40):
            low, high = day + dt.timedelta(hours=k), day + dt.timedelta(hours=k + 1)
            inside = [(max(a, low), min(b, high)) for a, b in mine if a < high and b > low]
            if inside:
                peak = max(sum(a <= t < b for a, b in inside) for t, _ in inside)
                want[cab, low.date(), low.hour] = (peak, sum((b - a).total_seconds() for a, b in inside) / 60)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in traffic.vehicles_in_use(trips_of(spark, spans)).collect()}
    assert got.keys() == want.keys() and all(got[k] == (want[k][0], pytest.approx(want[k][1], abs=1e-6)) for k in want)
    assert got["fhv", day.date(), 8] == (1, 10.0) and got["fhv", day.date(), 9] == (1, 20.0)


def test_gaps_cover_all_hours_without_trips(spark):
    at = lambda d, h: dt.datetime(2023, 1, d, h, 59, 59)
    spans = [("yellow", at(1, 0), at(1, 1)), ("yellow", at(2, 23), at(3, 0)), ("green", at(9, 5), at(9, 6)), ("yellow", at(1, 0), at(1, 2))]
    got = traffic.coverage_gaps(trips_of(spark, spans), dt.date(2023, 1, 1), dt.date(2023, 1, 2)).collect()
    day = dt.datetime(2023, 1, 1)
    assert {(r.cab_type, r.gap_start, r.gap_hours) for r in got} == {
        ("yellow", day.replace(hour=1), 46), ("green", day, 48), ("fhv", day, 48)}


def test_forecasts_beat_last_week_and_ignore_what_comes_later(spark):
    rows = queries.demand_model(spark, data_dir("sf0.01")).persist()
    features = queries.demand_features(spark, data_dir("sf0.01"))
    assert rows.count() == features.where("trip_date >= '2023-12-01'").count()
    assert rows.where("predicted_trips IS NULL OR isnan(predicted_trips) OR NOT predicted_trips BETWEEN 0 AND 1e9").isEmpty()
    error = lambda c: F.sum(F.pow(F.col(c) - F.col("trip_count"), 2))
    past = features.select("pickup_zone_id", "trip_date", "hour_of_day", "trips_7d_ago", "avg_trips_7d")
    mine, week, mean = rows.join(past, ["pickup_zone_id", "trip_date", "hour_of_day"]).agg(
        error("predicted_trips"), error("trips_7d_ago"), error("avg_trips_7d")).first()
    assert mine < week and mine < mean
    rows.unpersist()


def test_a_model_learns_a_steady_week_and_handles_unknown_zones(spark):
    schema = "pickup_zone_id int, trip_date date, hour_of_day int, day_of_week int, trip_count bigint, avg_trips_7d double"
    start, made = dt.date(2023, 1, 1), defaultdict(list)
    for d in range(90):
        date = start + dt.timedelta(days=d)
        for hour in (3, 9):
            made[date >= dt.date(2023, 3, 1)].append((1, date, hour, (date.weekday() + 1) % 7, 50 if hour == 9 else 2, 26.0 if d > 6 else None))
    later = made[True] + [(2, dt.date(2023, 3, 5), 9, 0, 7, 3.5), (2, dt.date(2023, 3, 5), 3, 0, 7, None)]
    model = forecast.train(spark.createDataFrame(made[False] + later, schema), dt.date(2023, 3, 1))
    got = {(r.pickup_zone_id, r.trip_date, r.hour_of_day): r.predicted_trips for r in forecast.forecast(spark.createDataFrame(later, schema), model).collect()}
    assert got[1, dt.date(2023, 3, 7), 9] == pytest.approx(50, abs=1) and got[1, dt.date(2023, 3, 7), 3] == pytest.approx(2, abs=1)
    assert got[2, dt.date(2023, 3, 5), 9] == 3.5 and got[2, dt.date(2023, 3, 5), 3] == 0
    nothing = forecast.train(spark.createDataFrame([], schema), dt.date(2023, 3, 1))
    assert nothing.isEmpty()
