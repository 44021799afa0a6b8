"""Planning tables against results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tripline.operators import planning


def test_borough_profile_keeps_trips_without_a_borough(spark):
    at = dt.datetime(2023, 1, 1, 8, 30)  # a Sunday
    trips = spark.createDataFrame(
        [
            ("yellow", 1, at, 10.0, 12.345),
            ("yellow", 2, at, 20.01, 21.0),
            ("yellow", 9, at, 60.0, None),
            ("fhv", 1, at, None, None),
        ],
        "cab_type string, pickup_zone_id int, pickup_at timestamp_ntz, fare_amount double, total_amount double",
    )
    zones = spark.createDataFrame([(1, "Queens"), (2, "Queens"), (3, "Bronx")], "LocationID bigint, Borough string")
    got = {(r.borough, r.cab_type): tuple(r[2:]) for r in planning.borough_demand_profile(trips, zones).collect()}
    assert got == {
        ("Queens", "yellow"): (0, 8, 2, Decimal("33.35"), Decimal("15.01"), Decimal("0.500")),
        (None, "yellow"): (0, 8, 1, Decimal("0.00"), Decimal("60.00"), Decimal("2.000")),
        ("Queens", "fhv"): (0, 8, 1, Decimal("0.00"), None, None),
    }


def test_bases_that_fall_behind_or_stop(spark):
    day = lambda month: dt.date(2023, month, 15)
    daily = spark.createDataFrame(
        [("a", day(1), 6), ("a", dt.date(2023, 1, 31), 4), ("a", day(2), 4), ("A", day(3), 1), ("b", day(4), 9)],
        "dispatching_base_num string, trip_date date, trip_count bigint",
    )
    rows = planning.underperforming_bases(daily, [(2023, 1), (2023, 2), (2023, 3)]).collect()
    assert sorted((r[0], r[1].month, *r[2:]) for r in rows) == [
        ("A", 3, 1, None, False),
        ("a", 1, 10, None, False),
        ("a", 2, 4, 10.0, True),
        ("a", 3, 0, 7.0, True),
    ]


def test_features_look_back_only(spark):
    first, last = dt.date(2023, 1, 1), dt.date(2023, 1, 9)
    demand = spark.createDataFrame(
        [(5, first, 0, 168), (5, dt.date(2023, 1, 8), 0, 7), (5, dt.date(2023, 1, 10), 0, 99), (6, dt.date(2022, 12, 31), 0, 1)],
        "pickup_zone_id int, trip_date date, hour_of_day int, trip_count bigint",
    )
    rows = {(r.trip_date.day, r.hour_of_day): r for r in planning.demand_features(demand, first, last).collect()}
    assert len(rows) == 9 * 24 and sum(r.trip_count for r in rows.values()) == 175
    assert tuple(rows[7, 23])[3:] == (6, 0, 0, None, None)
    assert tuple(rows[8, 0])[3:] == (0, 7, 0, 168, 1.0)
    assert tuple(rows[8, 1])[3:] == (0, 0, 0, 0, 7 / 168)
    assert rows[1, 5].trips_1d_ago is None and rows[9, 0].trips_1d_ago == 7
