"""Loads, cleans, refreshes and backfills through stored tables, on small made-up files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from support import data_dir
from tripline.plans import jobs
from tripline.plans.tables import Warehouse
from tripline.schemas import CLEAN_TRIPS, ZONE_DEMAND
from tripline.sources.trip_files import (
    ColumnCollisionError,
    NoSourceFilesError,
    build_raw,
    read_class_sources,
    skipped_files,
)


def write(spark, path, rows, ddl):
    spark.createDataFrame(rows, ddl).write.parquet(str(path))
    return str(path)


def test_drifting_names_and_types_load_as_one_text_column(spark, tmp_path):
    jan = write(spark, tmp_path / "y1", [("yellow_tripdata_2023-01.parquet", 12.5, 7)],
                "source_file string, `Fare Amount` double, PULocationID bigint")
    feb = write(spark, tmp_path / "y2", [("yellow_tripdata_2023-02.parquet", 13.0, 8.0)],
                "source_file string, fare_amount double, pulocationid double")
    frames = read_class_sources(spark, {"yellow": [jan, feb]})
    raw = build_raw(frames, [(2023, 1), (2023, 2)])
    assert raw.columns == ["source_file", "fare_amount", "pulocationid", "cab_type", "file_year", "file_month"]
    assert sorted((r["fare_amount"], r["pulocationid"], r["file_month"]) for r in raw.collect()) == [
        ("12.5", "7", 1), ("13.0", "8.0", 2)]


def test_colliding_names_fail_the_load(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    bad = str(tmp_path / "y.parquet")
    pq.write_table(
        pa.table({"source_file": ["yellow_tripdata_2023-01.parquet"], "Fare Amount": [1.0], "fare_amount": [2.0]}),
        bad,
    )
    with pytest.raises(ColumnCollisionError):
        build_raw(read_class_sources(spark, {"yellow": [bad]}), [(2023, 1)])


def test_missing_files_are_skipped_and_all_missing_fails(spark, tmp_path):
    y = write(spark, tmp_path / "y", [("yellow_tripdata_2023-01.parquet", 1.0)], "source_file string, fare_amount double")
    frames = read_class_sources(spark, {"yellow": [y]})
    got = [(r.file_year, r.file_month) for r in skipped_files(spark, frames, [(2023, 1), (2023, 2)]).collect()]
    assert got == [(2023, 2)]
    wh = Warehouse.fresh(spark, "test")
    with pytest.raises(NoSourceFilesError):
        jobs.load_raw_trips(spark, {"yellow": [y]}, wh, [(2024, 5)])
    assert not wh.exists(jobs.RAW_TABLE)


@pytest.fixture(scope="module")
def loaded(spark):
    """A warehouse with raw and trip tables for 2023 of the sf0.001 tables."""
    wh = Warehouse.fresh(spark, "jobs")
    sources = jobs.sources_in(data_dir("sf0.001"))
    report = jobs.load_raw_trips(spark, sources, wh, None)
    jobs.write_clean_trips(spark, wh, None, None, dt.datetime(2024, 1, 1))
    return wh, report


def test_load_reports_rows_per_period(spark, loaded):
    wh, report = loaded
    assert report.total() == wh.read(jobs.RAW_TABLE).count()
    assert report.skipped and all(len(s) == 3 for s in report.skipped)


def test_empty_periods_keep_the_old_trip_table(spark, loaded):
    wh, _ = loaded
    before = wh.read_spec(CLEAN_TRIPS).count()
    report = jobs.write_clean_trips(spark, wh, None, [(2030, 1)])
    assert report.rows.count() == 0
    assert wh.read_spec(CLEAN_TRIPS).count() == before


def test_backfill_touches_only_its_periods(spark, loaded):
    wh, _ = loaded
    before = wh.read_spec(CLEAN_TRIPS)
    untouched = before.filter(F.col("file_month") != 3).select("trip_id", "loaded_at").collect()
    raw = wh.read(jobs.RAW_TABLE)
    jobs.backfill_periods(spark, wh, raw, [(2023, 3)], dt.datetime(2025, 1, 1))
    after = wh.read_spec(CLEAN_TRIPS)
    assert sorted(after.filter(F.col("file_month") != 3).select("trip_id", "loaded_at").collect()) == sorted(untouched)
    march = after.filter(F.col("file_month") == 3).select("loaded_at").distinct().collect()
    assert [r[0] for r in march] == [dt.datetime(2025, 1, 1)]


def test_refresh_twice_changes_nothing(spark, loaded):
    wh, _ = loaded
    first = {r[0]: (r[1], r[2]) for r in jobs.refresh_summaries(spark, wh).collect()}
    snapshot = sorted(wh.read_spec(ZONE_DEMAND).collect())
    second = {r[0]: (r[1], r[2]) for r in jobs.refresh_summaries(spark, wh).collect()}
    assert first == second
    assert sorted(wh.read_spec(ZONE_DEMAND).collect()) == snapshot
    assert first["hourly_fare_profile"][1] <= 336


def test_full_refresh_reports_every_table(spark):
    wh = Warehouse.fresh(spark, "full")
    out = {r[0]: r[1] for r in jobs.full_refresh(spark, jobs.sources_in(data_dir("sf0.001")), wh).collect()}
    assert set(out) == {"raw_trips", "clean_trips", "zone_demand_trend", "hourly_fare_profile", "driver_revenue_rank"}
    assert out["clean_trips"] <= out["raw_trips"]


def test_jdbc_reads_split_one_partition_per_period():
    from tripline.sources.jdbc import period_predicates

    assert period_predicates([(2023, 2), (2023, 1), (2023, 2)]) == [
        "file_year = 2023 AND file_month = 1",
        "file_year = 2023 AND file_month = 2",
    ]


def test_unopenable_files_are_skipped_and_reported(spark, tmp_path):
    good = write(spark, tmp_path / "y", [("yellow_tripdata_2023-01.parquet", 1.0)], "source_file string, fare_amount double")
    broken = tmp_path / "broken.parquet"
    broken.write_bytes(b"made-up bytes for the test, not a Parquet file")
    wh = Warehouse.fresh(spark, "tolerant")
    report = jobs.load_raw_trips(spark, {"yellow": [good, str(broken), str(tmp_path / "absent")]}, wh, [(2023, 1)])
    assert report.total() == 1
    assert len(report.unreadable) == 2


def test_command_line_periods():
    from tripline.__main__ import parse_periods

    assert parse_periods("2023-11:2024-02") == [(2023, 11), (2023, 12), (2024, 1), (2024, 2)]
    assert parse_periods("2023-03,2023-07") == [(2023, 3), (2023, 7)]


def test_lineage_and_text_columns(spark, tmp_path):
    from tripline.sources.trip_files import stringify_columns, tag_lineage, union_evolving_schemas

    a = spark.createDataFrame([("green_tripdata_2023-07.parquet", 1)], "source_file string, `Trip Type` bigint")
    b = spark.createDataFrame([("green_tripdata_2023-08.parquet", 2.5)], "source_file string, ehail_fee double")
    tagged = union_evolving_schemas([tag_lineage(stringify_columns(a), "green"), tag_lineage(stringify_columns(b), "green")])
    got = sorted((r["file_month"], r["trip_type"], r["ehail_fee"]) for r in tagged.collect())
    assert got == [(7, "1", None), (8, None, "2.5")]
    assert tag_lineage(a, "green", 2020, 2).select("file_year", "file_month").first() == (2020, 2)


def test_files_sharing_a_layout_load_in_one_scan(spark, tmp_path):
    a = write(spark, tmp_path / "a", [("yellow_tripdata_2023-01.parquet", 1.0)], "source_file string, fare_amount double")
    b = write(spark, tmp_path / "b", [("yellow_tripdata_2023-02.parquet", 2.0, 3.0)],
              "source_file string, fare_amount double, tip_amount double")
    c = write(spark, tmp_path / "c", [("yellow_tripdata_2023-03.parquet", 7)], "source_file string, fare_amount bigint")
    frames = read_class_sources(spark, {"yellow": [a, b]})
    assert len(frames["yellow"]) == 1
    drift = read_class_sources(spark, {"yellow": [a, b, c]})
    assert len(drift["yellow"]) == 3
    raw = build_raw(drift, [(2023, 1), (2023, 2), (2023, 3)])
    assert sorted((r["file_month"], r["fare_amount"], r["tip_amount"]) for r in raw.collect()) == [
        (1, "1.0", None), (2, "2.0", "3.0"), (3, "7", None)]


def test_source_manifest_expands_parameters(spark):
    from tripline.sources.manifest import source_manifest

    rows = source_manifest(spark, "/data/trips", years=[2023, 2023], months=[7, 1], classes=["fhv", "green"]).collect()
    assert len(rows) == 4
    assert "/data/trips/green_tripdata_2023-07.parquet" in {r["location"] for r in rows}
    assert source_manifest(spark, "base").count() == 36


def test_load_metrics_add_up_and_clean_never_exceeds_raw(spark):
    from tripline.plans import queries

    rows = queries.load_metrics(spark, data_dir("sf0.01")).collect()
    raw = {(r.file_year, r.file_month): r.row_count for r in rows if r.table_name == "raw_trips"}
    clean = {(r.file_year, r.file_month): r.row_count for r in rows if r.table_name == "clean_trips"}
    assert raw and clean and set(clean) <= set(raw)
    assert all(clean[p] <= raw[p] for p in clean)
    assert sum(raw.values()) == queries.raw_rows(spark, data_dir("sf0.01")).count()


def test_ensure_tables_keeps_existing_rows_and_is_idempotent(spark):
    from tripline.schemas import MANAGED_TABLES, ZONE_DEMAND

    wh = Warehouse.fresh(spark, "ensure")
    wh.adopt(ZONE_DEMAND, f"{data_dir('sf0.001')}/prior_zone_demand.parquet")
    before = wh.read_spec(ZONE_DEMAND).count()
    created = [wh.ensure(spec) for spec in MANAGED_TABLES]
    assert created == [True, False, True, True]
    assert [wh.ensure(spec) for spec in MANAGED_TABLES] == [False] * 4
    assert wh.read_spec(ZONE_DEMAND).count() == before > 0
    assert wh.read_spec(CLEAN_TRIPS).count() == 0
