"""Sketch estimates against exact answers, and analyses against brute force in pandas."""

from __future__ import annotations

import datetime as dt
import math
import random

import pandas as pd
import pytest

from tripline.operators import analytics
from tripline.schemas import TRIP_FIELDS


@pytest.fixture(scope="module")
def trips(spark):
    """Made-up trips: many for-hire bases on a few dates, metered fares in a few slots."""
    rng = random.Random(7)
    names = TRIP_FIELDS.fieldNames()
    rows = []
    for i in range(6000):
        day = dt.datetime(2023, 7, 2 + i % 3, 8 + i % 2)
        base = f"B{rng.randrange(1500 if i % 3 else 40):05d}"
        rows.append(dict(cab_type="fhv", pickup_at=day, dispatching_base_num=base))
        rows.append(dict(cab_type="yellow", pickup_at=day, fare_amount=float(rng.randrange(250, 9000)) / 100))
    rows.append(dict(cab_type="fhv", pickup_at=dt.datetime(2023, 7, 2), dispatching_base_num="b00001 "))
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], TRIP_FIELDS)


@pytest.fixture(scope="module")
def zone_demand(spark):
    rows = [
        (1, dt.date(2023, 7, 3), 8, 4), (1, dt.date(2023, 7, 10), 8, 6), (1, dt.date(2023, 7, 4), 8, 5),
        (2, dt.date(2023, 7, 3), 8, 1), (2, dt.date(2023, 7, 17), 8, 9), (2, dt.date(2023, 7, 5), 9, 2),
    ]
    return spark.createDataFrame(rows, "pickup_zone_id int, trip_date date, hour_of_day int, trip_count bigint")


def test_forecast_is_the_zero_filled_weekday_mean(zone_demand):
    pdf = zone_demand.toPandas()
    got = {(r["pickup_zone_id"], r["day_of_week"], r["hour_of_day"]): r
           for r in analytics.demand_forecast(zone_demand).collect()}
    days = pd.date_range(pdf.trip_date.min(), pdf.trip_date.max())
    for zone, g in pdf.groupby("pickup_zone_id"):
        for (dow, hour), cell in g.assign(dow=pd.to_datetime(g.trip_date).dt.dayofweek.map(lambda d: (d + 1) % 7)).groupby(["dow", "hour_of_day"]):
            n = sum(1 for d in days if (d.dayofweek + 1) % 7 == dow)
            r = got[(zone, dow, hour)]
            assert r["history_days"] == n
            assert abs(r["forecast_trips"] - cell.trip_count.sum() / n) < 1e-4


def test_consistency_ranks_steadier_zones_first(zone_demand):
    rows = {r["pickup_zone_id"]: r for r in analytics.zone_demand_consistency(zone_demand).collect()}
    pdf = zone_demand.toPandas()
    cvs = {}
    days = pd.date_range(pdf.trip_date.min(), pdf.trip_date.max())
    for zone, g in pdf.groupby("pickup_zone_id"):
        per_hour = []
        for hour, h in g.groupby("hour_of_day"):
            series = pd.Series(0.0, index=days)
            for _, r in h.iterrows():
                series[pd.Timestamp(r.trip_date)] = r.trip_count
            per_hour.append(series.std(ddof=0) / series.mean())
        cvs[zone] = sum(per_hour) / len(per_hour)
    for zone, cv in cvs.items():
        assert abs(rows[zone]["demand_cv"] - cv) < 1e-9
    order = sorted(cvs, key=lambda z: (cvs[z], z))
    assert [rows[z]["consistency_rank"] for z in order] == list(range(1, len(order) + 1))


def test_zone_served_once_is_not_the_steadiest(spark):
    steady = [(1, f"2023-01-{day:02d}", 8, 5) for day in range(1, 30)]
    rows = spark.createDataFrame([*steady, (2, "2023-01-05", 8, 5)], "pickup_zone_id int, d string, hour_of_day int, trip_count bigint")
    ranked = analytics.zone_demand_consistency(rows.selectExpr("pickup_zone_id", "date(d) trip_date", "hour_of_day", "trip_count"))
    assert {r.pickup_zone_id: r.consistency_rank for r in ranked.collect()} == {1: 1, 2: 2}
