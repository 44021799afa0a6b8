"""Conforming, validation, deduplication, summaries, merges and reports on hand-made rows.

Every row here is invented for the test; amounts and times are chosen so that
the expected answers can be worked out by hand.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tripline.operators import clean as cleaning
from tripline.operators import reports, summaries
from tripline.operators.merge import KeyViolationError, check_source_keys, merge_upsert
from tripline.schemas import TRIP_FIELDS

RAW_COLUMNS = (
    "vendorid tpep_pickup_datetime tpep_dropoff_datetime passenger_count trip_distance pulocationid "
    "dolocationid fare_amount tip_amount total_amount lpep_pickup_datetime lpep_dropoff_datetime "
    "dispatching_base_num pickup_datetime dropoff_datetime cab_type"
).split()


def raw_rows(spark, rows, year=2023, month=7):
    """All-text raw rows from dicts; absent fields are NULL."""
    data = [tuple(r.get(c) for c in RAW_COLUMNS) + (year, month) for r in rows]
    ddl = ", ".join(f"{c} string" for c in RAW_COLUMNS) + ", file_year int, file_month int"
    return spark.createDataFrame(data, ddl)


def yellow(pickup="2023-07-04 08:00:00", dropoff="2023-07-04 08:20:00", pu="10", do="20",
           fare="10.0", tip="1.0", total="12.0", distance="2.0", passengers="1", **kw):
    row = dict(cab_type="yellow", tpep_pickup_datetime=pickup, tpep_dropoff_datetime=dropoff,
               pulocationid=pu, dolocationid=do, fare_amount=fare, tip_amount=tip,
               total_amount=total, trip_distance=distance, passenger_count=passengers, vendorid="1")
    row.update(kw)
    return row


def fhv(pickup="2023-07-04 08:00:00", dropoff="2023-07-04 08:20:00", pu="10.0", do="20.0", base="B00001"):
    return dict(cab_type="fhv", pickup_datetime=pickup, dropoff_datetime=dropoff,
                pulocationid=pu, dolocationid=do, dispatching_base_num=base)


def trips_df(spark, rows):
    """Typed trip rows in the trip layout from dicts (missing fields NULL)."""
    names = TRIP_FIELDS.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], TRIP_FIELDS)


def test_zone_text_is_truncated_through_double(spark):
    raw = raw_rows(spark, [yellow(pu="132.0"), yellow(pu="132.9"), yellow(pu="abc")])
    got = sorted((r[0] is None, r[0]) for r in cleaning.conform_yellow(raw).select("pickup_zone_id").collect())
    assert [v for _, v in got] == [132, 132, None]


def test_amount_test_applies_to_metered_classes_only(spark):
    raw = raw_rows(spark, [
        yellow(fare="0"), yellow(distance="0"), yellow(total="-1"), yellow(fare="NaN"),
        yellow(fare=None), yellow(tip="-2.0", passengers="0"), fhv(),
    ])
    conformed = cleaning.conform_all(raw)
    assert conformed.filter(F.col("cab_type") == "yellow").count() == 1
    assert conformed.filter(F.col("cab_type") == "fhv").count() == 1


@pytest.mark.parametrize(
    "row, kept",
    [
        (yellow(pu="0"), False),
        (yellow(pu="1"), True),
        (yellow(do="263"), True),
        (yellow(do="264"), False),
        (yellow(pickup="2019-01-01 00:00:00", dropoff="2019-01-01 00:10:00"), True),
        (yellow(pickup="2025-01-01 00:00:00", dropoff="2025-01-01 00:10:00"), False),
        (yellow(dropoff="2023-07-04 08:01:00"), True),
        (yellow(dropoff="2023-07-04 08:00:59"), False),
        (yellow(dropoff="2023-07-04 13:00:00"), True),
        (yellow(dropoff="2023-07-04 13:00:01"), False),
        (yellow(dropoff="2023-07-04 07:59:00"), False),
        (yellow(pickup="2023-07-04 08:00:00.9", dropoff="2023-07-04 08:01:00.1"), True),
        (yellow(pickup="2023-7-4 8:00:00"), False),
        (yellow(pickup="2023-02-30 08:00:00"), False),
        (yellow(pu=None), False),
        (fhv(pu="264.0"), False),
    ],
)
def test_validation_bounds(spark, row, kept):
    raw = raw_rows(spark, [row])
    assert cleaning.valid_trips(cleaning.conform_all(raw)).count() == (1 if kept else 0)


def test_dedupe_keeps_first_by_order_within_period(spark):
    raw = raw_rows(spark, [fhv(base="B00002"), fhv(base="B00001"), fhv(base=None)])
    valid = cleaning.valid_trips(cleaning.conform_all(raw))
    once = cleaning.dedupe_trips(valid)
    assert [r[0] for r in once.select("dispatching_base_num").collect()] == ["B00001"]
    assert sorted(once.collect()) == sorted(cleaning.dedupe_trips(once.repartition(4)).collect())


def trip(**kw):
    base = dict(cab_type="yellow", pickup_at=dt.datetime(2023, 7, 2, 8, 10), dropoff_at=dt.datetime(2023, 7, 2, 8, 30),
                pickup_zone_id=5, dropoff_zone_id=6, trip_distance=1.0, fare_amount=10.0, tip_amount=0.0,
                total_amount=11.0, passenger_count=1, trip_duration_min=20.0, file_year=2023, file_month=7)
    base.update(kw)
    return base


def test_tip_share_is_a_mean_of_ratios(spark):
    df = trips_df(spark, [trip(fare_amount=10.0, tip_amount=5.0), trip(fare_amount=100.0, tip_amount=0.0),
                          trip(fare_amount=50.0, tip_amount=None)])
    row = summaries.zone_demand_trend(df).first()
    assert row["trip_count"] == 3 and row["avg_tip_pct"] == Decimal("0.2500")
    assert row["avg_fare"] == Decimal("53.33")


def test_surge_uses_the_trip_weighted_baseline(spark):
    sunday = dt.datetime(2023, 7, 2, 8, 10)
    monday = dt.datetime(2023, 7, 3, 9, 10)
    df = trips_df(spark, [trip(pickup_at=sunday, fare_amount=10.0)] * 3 + [trip(pickup_at=monday, fare_amount=30.0)])
    assert summaries.class_baseline_fare(df).first()["baseline_fare"] == 15.0
    got = {(r["day_of_week"], r["hour_of_day"]): r["surge_index"] for r in summaries.hourly_fare_profile(df).collect()}
    assert got == {(0, 8): Decimal("0.667"), (1, 9): Decimal("2.000")}


def test_bases_rank_by_trip_count_with_gaps(spark):
    rows = [trip(cab_type="fhv", dispatching_base_num="B1", pickup_at=dt.datetime(2023, 7, 4, h)) for h in (1, 2, 3)]
    rows += [trip(cab_type="fhv", dispatching_base_num="B2", pickup_at=dt.datetime(2023, 7, 4, h)) for h in (1, 2, 3)]
    rows += [trip(cab_type="fhv", dispatching_base_num="B3", pickup_at=dt.datetime(2023, 7, 4, 5))]
    rows += [trip(cab_type="fhv", dispatching_base_num=None)]
    fhv_rows = [dict(r, fare_amount=None, total_amount=None, tip_amount=None) for r in rows]
    ranked = summaries.driver_revenue_rank(trips_df(spark, fhv_rows))
    got = sorted((r["dispatching_base_num"], r["revenue_rank"], r["total_revenue"]) for r in ranked.collect())
    assert got == [("B1", 1, Decimal("0.00")), ("B2", 1, Decimal("0.00")), ("B3", 3, Decimal("0.00"))]


def test_upsert_replaces_matched_adds_new_keeps_stored(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v bigint")
    source = spark.createDataFrame([("b", 5), ("c", 7)], "k string, v int")
    merged = merge_upsert(target, source, ["k"])
    assert sorted(map(tuple, merged.collect())) == [("a", 1), ("b", 5), ("c", 7)]
    assert dict(merged.dtypes)["v"] == "bigint"
    again = merge_upsert(merged, source, ["k"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


@pytest.mark.parametrize("rows", [[("a", 1), ("a", 2)], [(None, 1)]])
def test_upsert_rejects_bad_source_keys(spark, rows):
    with pytest.raises(KeyViolationError):
        check_source_keys(spark.createDataFrame(rows, "k string, v int"), ["k"])


def test_reports_follow_their_cuts_and_orders(spark):
    monday = dt.date(2023, 7, 3)
    zone = spark.createDataFrame(
        [(1, monday, 7, 10), (1, monday, 8, 2), (2, monday, 9, 6), (3, monday, 10, 99), (4, dt.date(2023, 7, 4), 8, 50)],
        "pickup_zone_id int, trip_date date, hour_of_day int, trip_count bigint",
    )
    got = [(r[0], r[1]) for r in reports.busiest_zones(zone).collect()]
    assert got == [(1, Decimal("6.00")), (2, Decimal("6.00"))]
    ranks = spark.createDataFrame(
        [(f"B{i}", dt.date(2023, 7, 4), 10, 1) for i in range(7)], "dispatching_base_num string, trip_date date, "
        "trip_count bigint, revenue_rank int")
    assert [r[0] for r in reports.top_bases(ranks).collect()] == ["B0", "B1", "B2", "B3", "B4"]
    profile = spark.createDataFrame(
        [("yellow", 5, 1, Decimal("1.000")), ("yellow", 5, 2, None), ("yellow", 5, 3, Decimal("2.000"))],
        "cab_type string, day_of_week int, hour_of_day int, surge_index decimal(18,3)",
    ).withColumn("avg_fare", F.lit(None).cast("decimal(18,2)"))
    assert [r[0] for r in reports.surge_by_hour(profile).collect()] == [2, 3, 1]


def test_single_tests_compose_to_the_validity_filter(spark):
    raw = raw_rows(spark, [
        yellow(pu="0"), yellow(), yellow(dropoff="2023-07-04 08:00:30"),
        yellow(pickup="2025-02-01 08:00:00", dropoff="2025-02-01 08:20:00"), fhv(do="264.0"),
        yellow(fare="0"), yellow(pickup="n/a"),
    ])
    shaped = cleaning.filter_timestamp_shape(
        cleaning.route_by_class(raw, "yellow"), ["tpep_pickup_datetime", "tpep_dropoff_datetime"])
    assert shaped.count() == 5
    assert cleaning.filter_positive_amounts(shaped).count() == 4
    conformed = cleaning.conform_all(raw)
    chained = cleaning.filter_zones(cleaning.filter_duration(
        cleaning.filter_chronology(cleaning.filter_pickup_window(conformed))))
    assert sorted(cleaning.project_trips(chained).collect()) == sorted(cleaning.valid_trips(conformed).collect())
    assert cleaning.valid_trips(conformed).count() == 1


def test_baseline_join_gives_the_same_surge(spark):
    sunday, monday = dt.datetime(2023, 7, 2, 8, 10), dt.datetime(2023, 7, 3, 9, 10)
    df = trips_df(spark, [trip(pickup_at=sunday, fare_amount=10.0)] * 3 + [trip(pickup_at=monday, fare_amount=30.0)]
                  + [trip(cab_type="green", pickup_at=monday, fare_amount=4.0)])
    joined = summaries.join_class_baseline(summaries.fare_slot_stats(df), summaries.class_baseline_fare(df))
    via_join = {(r["cab_type"], r["day_of_week"], r["hour_of_day"]): round(r["avg_fare"] / r["baseline_fare"], 3)
                for r in joined.collect()}
    profile = {(r["cab_type"], r["day_of_week"], r["hour_of_day"]): float(r["surge_index"])
               for r in summaries.hourly_fare_profile(df).collect()}
    assert via_join == profile


def test_upsert_key_split_into_matched_and_new(spark):
    from tripline.operators.merge import conflict_upsert, match_upsert_keys

    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v bigint")
    source = spark.createDataFrame([("b", 5), ("c", 7)], "k string, v bigint")
    matched, new = match_upsert_keys(target, source, ["k"])
    assert [r["k"] for r in matched.collect()] == ["b"] and [r["k"] for r in new.collect()] == ["c"]
    assert sorted(map(tuple, conflict_upsert(target, source, ["k"]).collect())) == [("a", 1), ("b", 5), ("c", 7)]
