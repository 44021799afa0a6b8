"""Physical plans: pruned scans, pushed filters, pre-shuffle limits and no Python evaluation."""

from __future__ import annotations

import contextlib
import io
import re

from support import data_dir
from tripline.operators.clean import clean
from tripline.operators.rejects import outcomes
from tripline.plans import queries


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_zone_demand_reads_only_what_it_needs(spark):
    plan = plan_of(queries.zone_demand_trend(spark, data_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)
    scans = re.findall(r"Location: InMemoryFileIndex \[[^\]]*/(\w+)\.parquet\]", plan)
    assert sorted(scans) == ["green_trip_records", "yellow_trip_records"]
    read_schemas = re.findall(r"ReadSchema: (.*)", plan)
    assert read_schemas and all("tolls_amount" not in s and "RatecodeID" not in s for s in read_schemas)
    assert plan.count("In(source_file,") == 2
    assert plan.count("WindowGroupLimit") >= 2


def test_clean_trips_scans_each_table_once(spark):
    plan = plan_of(queries.trips(spark, data_dir("sf0.01")))
    scans = re.findall(r"Location: InMemoryFileIndex \[[^\]]*/(\w+)\.parquet\]", plan)
    assert sorted(scans) == ["fhv_trip_records", "green_trip_records", "yellow_trip_records"]
    assert plan.count("Exchange hashpartitioning") + plan.count("Exchange (") >= 1
    assert not any(node in plan for node in PYTHON_NODES)


def test_fare_profile_uses_one_scan_per_class_table(spark):
    plan = plan_of(queries.hourly_fare_profile(spark, data_dir("sf0.01")))
    scans = re.findall(r"Location: InMemoryFileIndex \[[^\]]*/(\w+)\.parquet\]", plan)
    assert sorted(scans) == ["green_trip_records", "yellow_trip_records"]


def test_filters_do_not_parse_text_again(spark):
    raw = queries.raw_rows(spark, data_dir("sf0.01"))
    for df in (clean(raw), outcomes(raw)):
        conditions = re.findall(r"^Condition *: (.*)", plan_of(df), re.M)
        assert conditions and not any("RLIKE" in c for c in conditions)
