"""Outcomes of raw rows, exact means, and summaries after a backfill, against recounts from the tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from support import data_dir
from tripline.functions import parse_measure
from tripline.operators import summaries
from tripline.operators.rejects import outcomes
from tripline.plans import jobs, queries
from tripline.plans.tables import Warehouse
from tripline.schemas import BASE_RANK, FARE_PROFILE, SUMMARY_TABLES, ZONE_DEMAND


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_outcomes_add_up_and_kept_rows_are_the_trips(spark, name):
    folder = data_dir(name)
    rows = queries.rejected_trips(spark, folder).collect()
    total, kept = {}, {}
    for r in rows:
        file = (r.cab_type, r.file_year, r.file_month)
        total[file] = total.get(file, 0) + r.row_count
        if r.outcome == "kept":
            kept[file] = r.row_count
    file = ["cab_type", "file_year", "file_month"]
    count = lambda df: {tuple(r)[:3]: r[3] for r in df.groupBy(*file).count().collect()}
    assert total == count(queries.raw_rows(spark, folder)) and kept == count(queries.trips(spark, folder))
    assert len({tuple(r)[:4] for r in rows}) == len(rows)


def test_each_row_gets_the_first_rule_that_it_breaks(spark):
    good = ("2023-05-01 10:00:00", "2023-05-01 10:20:00", "5", "7", "12.5", "3", "14")
    change = lambda **at: tuple(at.get(f"c{i}", v) for i, v in enumerate(good))
    want = {
        "kept": [good],
        "duplicate": [good, change(c3="9")],
        "bad_time": [change(c0=None), change(c1="2023-02-30 10:00:00", c4="-1"), change(c0="n/a")],
        "bad_amount": [change(c4="0"), change(c5="3d", c2=None), change(c6=None)],
        "outside_window": [change(c0="2018-12-31 23:59:59"), change(c0="2025-01-01 00:00:00")],
        "bad_order": [change(c1=good[0]), change(c1="2023-05-01 09:00:00", c2="0")],
        "bad_duration": [change(c1="2023-05-01 10:00:59"), change(c1="2023-05-01 15:00:01")],
        "bad_zone": [change(c2="264"), change(c3=None), change(c3="0")],
    }
    names = "lpep_pickup_datetime lpep_dropoff_datetime pulocationid dolocationid fare_amount trip_distance total_amount".split()
    rows = [(*r, "green", 2023, 5) for rs in want.values() for r in rs]
    raw = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names) + ", cab_type string, file_year int, file_month int")
    got = {r.outcome: r[1] for r in outcomes(raw.repartition(5)).groupBy("outcome").count().collect()}
    assert got == {k: len(v) for k, v in want.items()}


def test_numbers_in_other_notations_are_not_measures(spark):
    texts = ["12", " -1.5e3 ", ".5", "7.", "+2", "12d", "12f", "0x1p3", "NaN", "Infinity", "", None, "1,5", "1e400"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_measure("t")).collect()
    assert [r[0] for r in got] == [12.0, -1500.0, 0.5, 7.0, 2.0] + [None] * 9


def made_up_trips(spark, fares):
    rows = [("yellow", dt.datetime(2023, 5, 1, 10), 5, f, 0.1, f / 3, f, 1 / 3, None, 2023, 5) for f in fares]
    return spark.createDataFrame(
        rows, "cab_type string, pickup_at timestamp_ntz, pickup_zone_id int, fare_amount double, trip_distance double, "
        "tip_amount double, total_amount double, trip_duration_min double, dispatching_base_num string, file_year int, file_month int"
    )


def test_means_do_not_depend_on_the_order_or_the_partitions(spark):
    draw = random.Random(8)
    fares = [0.1, 0.2, 0.3, 1e9 + 0.07, 2.675, 1.005] * 50 + [0.035]
    seen = set()
    for parts in (1, 3, 7, 16):
        draw.shuffle(fares)
        trips = made_up_trips(spark, fares).repartition(parts)
        seen.add((tuple(summaries.fare_slot_stats(trips).first()), tuple(summaries.hourly_fare_profile(trips).first()),
                  tuple(summaries.zone_demand_trend(trips).first())))
    assert len(seen) == 1


def test_a_mean_too_large_for_its_column_is_null(spark):
    row = summaries.zone_demand_trend(made_up_trips(spark, [3e11, 5e11])).first()
    assert (row.trip_count, row.avg_fare, float(row.avg_distance)) == (2, None, 0.1)


def test_summaries_from_partial_sums_equal_those_from_trips(spark):
    trips = queries.trips(spark, data_dir("sf0.01")).persist()
    totals = summaries.trip_totals(trips)
    for whole, name in ((summaries.zone_demand_trend, ZONE_DEMAND.name), (summaries.hourly_fare_profile, FARE_PROFILE.name),
                        (summaries.driver_revenue_rank, BASE_RANK.name)):
        a, b = whole(trips), jobs.FRESH_SUMMARIES[name](totals)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    trips.unpersist()


def test_a_backfill_updates_all_summaries_and_rewrites_changed_months_only(spark):
    folder, periods = data_dir("sf0.001"), [(2023, 10), (2023, 11)]
    wh = Warehouse.fresh(spark, "late")
    jobs.write_clean_trips(spark, wh, queries.raw_by_class(spark, folder))
    jobs.refresh_summaries(spark, wh)
    before = {s.name: {tuple(r) for r in wh.read_spec(s).collect()} for s in SUMMARY_TABLES}
    march = {s.name: set(wh.read_spec(s).where("trip_date < '2023-05-01'").inputFiles()) for s in (ZONE_DEMAND, BASE_RANK)}
    raw = {c: df.where("file_month <> 10 OR hash(source_file, pulocationid) % 2 = 0") for c, df in queries.raw_by_class(spark, folder).items()}
    report = jobs.backfill_summaries(spark, wh, raw, periods).collect()
    trips = wh.read("clean_trips")
    fresh = {ZONE_DEMAND: summaries.zone_demand_trend, FARE_PROFILE: summaries.hourly_fare_profile, BASE_RANK: summaries.driver_revenue_rank}
    for spec, make in fresh.items():
        after = {tuple(r) for r in wh.read_spec(spec).collect()}
        now = {tuple(r) for r in make(trips).collect()}
        keys = {r[: len(spec.key)] for r in now}
        assert after == now | {r for r in before[spec.name] if r[: len(spec.key)] not in keys}
        mine = [r for r in report if r.table_name == spec.name]
        assert sum(r.unchanged_rows for r in mine) == len(after & before[spec.name])
        assert sum(r.inserted_rows + r.updated_rows for r in mine) == len(after - before[spec.name]) > 0
    for spec, old in ((ZONE_DEMAND, march[ZONE_DEMAND.name]), (BASE_RANK, march[BASE_RANK.name])):
        kept = set(wh.read_spec(spec).where("trip_date < '2023-05-01'").inputFiles())
        assert len(old & kept) >= 4
    again = jobs.backfill_summaries(spark, wh, raw, periods)
    assert again.where("inserted_rows + updated_rows > 0").isEmpty() and len(again.collect()) == len(report)
