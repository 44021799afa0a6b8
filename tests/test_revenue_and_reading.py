"""Revenue by zone, and reading files that are missing, drift or have colliding names."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tripline.functions import scalars
from tripline.operators import summaries
from tripline.operators.merge import merge_upsert
from tripline.sources import trip_files

TRIPS = "cab_type string, pickup_zone_id int, pickup_at timestamp_ntz, fare_amount double, total_amount double"


@pytest.fixture(scope="module")
def trips(spark):
    at = dt.datetime
    return spark.createDataFrame(
        [
            ("yellow", 7, at(2023, 1, 31, 23, 59), 10.0, 12.5),
            ("green", 7, at(2023, 1, 1, 23, 0), 1.25, 2.0),
            ("yellow", 7, at(2023, 2, 1, 0, 0), 4.0, 5.0),
            ("yellow", 9, at(2023, 2, 1, 8, 0), 4.0, 14.5),
            ("fhv", 7, at(2023, 2, 1, 0, 0), None, None),
        ],
        TRIPS,
    )


def test_monthly_revenue_by_hand(trips):
    got = {(r[0], r[1]): tuple(r[2:]) for r in summaries.monthly_zone_revenue(trips).collect()}
    assert got == {
        (7, dt.date(2023, 1, 1)): (2, Decimal("14.50"), Decimal("11.25")),
        (7, dt.date(2023, 2, 1)): (1, Decimal("5.00"), Decimal("4.00")),
        (9, dt.date(2023, 2, 1)): (1, Decimal("14.50"), Decimal("4.00")),
    }


def test_peak_windows_share_ranks_and_keep_zones_without_names(spark, trips):
    zones = spark.createDataFrame([(7, "Queens", "Airport")], "LocationID bigint, Borough string, Zone string")
    got = {(r.pickup_zone_id, r.hour_of_day): (r.zone_name, r.revenue_rank) for r in summaries.peak_revenue_windows(trips, zones).collect()}
    assert got == {(7, 23): ("Airport", 1), (9, 8): (None, 1), (7, 0): ("Airport", 3)}


def test_missing_path_and_added_column_lose_nothing(spark, tmp_path):
    pq.write_table(pa.table({"a": [1]}), tmp_path / "one.parquet")
    pq.write_table(pa.table({"a": [2], "airport_fee": [3.0]}), tmp_path / "two.parquet")
    paths = [str(tmp_path / f"{n}.parquet") for n in ("one", "gone", "two")]
    frames, missing = trip_files.read_available_sources(spark, {"yellow": paths})
    assert missing == [paths[1]]
    assert sorted(map(tuple, frames["yellow"][0].select("a", "airport_fee").collect())) == [(1, None), (2, 3.0)]


def test_type_drift_inside_one_folder(spark, tmp_path):
    pq.write_table(pa.table({"a": [1]}), tmp_path / "one.parquet")
    pq.write_table(pa.table({"a": ["x"]}), tmp_path / "two.parquet")
    frames, missing = trip_files.read_available_sources(spark, {"green": [str(tmp_path)]})
    assert not missing and sorted(str(r[0]) for f in frames["green"] for r in f.collect()) == ["1", "x"]


def test_names_that_differ_in_case_fail_the_load(spark, tmp_path):
    pq.write_table(pa.table({"fare_amount": [1.0], "Fare_Amount": [2.0]}), tmp_path / "one.parquet")
    with pytest.raises(trip_files.ColumnCollisionError):
        trip_files.read_available_sources(spark, {"yellow": [str(tmp_path / "one.parquet")]})


def test_merge_leaves_repeated_stored_keys_to_be_found(spark):
    stored = spark.createDataFrame([(1, 5), (1, 6), (2, 7)], "k int, v int")
    merged = merge_upsert(stored, spark.createDataFrame([(2, 8)], "k int, v int"), ["k"])
    assert sorted(map(tuple, merged.collect())) == [(1, 5), (1, 6), (2, 8)]


def test_float_measures_read_as_their_text(spark):
    df = spark.range(1).selectExpr("cast(10.1 as float) f")
    assert df.select(scalars.measure_of("f", df.schema["f"].dataType)).first()[0] == 10.1
