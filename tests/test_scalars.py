"""Scalar parsing, time parts and rounding on hand-made values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.functions import (
    date_prefix_of,
    day_of_week,
    duration_minutes,
    exact_minutes,
    has_date_prefix,
    hour_of_day,
    int_of,
    measure_of,
    parse_int,
    parse_measure,
    parse_timestamp,
    round_half_up,
    timestamp_of,
    trip_id_digest,
)


def one_column(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_parse_int_truncates_through_double(spark):
    df = one_column(spark, ["132.0", "132.9", "abc", "-3.7", "NaN", "1e20", None, " 7 "])
    got = [r[0] for r in df.select(parse_int("s")).collect()]
    assert got == [132, 132, None, -3, None, None, None, 7]


def test_parse_measure_drops_nan_and_infinities(spark):
    df = one_column(spark, ["2.5", "NaN", "Infinity", "-Infinity", "x", None, "0"])
    got = [r[0] for r in df.select(parse_measure("s")).collect()]
    assert got == [2.5, None, None, None, None, None, 0.0]


@pytest.mark.parametrize(
    "text, prefix, parsed",
    [
        ("2023-07-04 08:05:00", True, dt.datetime(2023, 7, 4, 8, 5)),
        ("2023-07-04 8:5:0", True, dt.datetime(2023, 7, 4, 8, 5)),
        ("2023-07-04T08:05:00.25", True, dt.datetime(2023, 7, 4, 8, 5, 0, 250000)),
        ("2023-07-04", True, dt.datetime(2023, 7, 4)),
        ("2023-7-4 8:00:00", False, dt.datetime(2023, 7, 4, 8)),
        ("2023-02-30 08:00:00", True, None),
        ("0000-00-00 00:00:00", True, None),
        (" 2023-07-04 08:05:00", False, None),
        ("2023-07-04 08:05:00junk", True, None),
        ("n/a", False, None),
        ("", False, None),
    ],
)
def test_timestamp_shape_and_parse(spark, text, prefix, parsed):
    row = one_column(spark, [text]).select(has_date_prefix("s"), parse_timestamp("s")).first()
    assert row[0] is prefix
    if prefix:
        assert row[1] == parsed


def test_typed_values_behave_like_their_text(spark):
    """A stored timestamp or number conforms exactly as its rendered text does."""
    rows = [
        (dt.datetime(2023, 7, 4, 8, 5, 0, 500000), 132.9, 7, float("nan")),
        (dt.datetime(2019, 1, 1), -0.5, None, float("inf")),
    ]
    df = spark.createDataFrame(rows, "t timestamp_ntz, d double, n bigint, bad double")
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    typed_cols = {f.name: f.dataType for f in df.schema.fields}
    typed = df.select(
        date_prefix_of("t", typed_cols["t"]), timestamp_of("t", typed_cols["t"]),
        measure_of("d", typed_cols["d"]), int_of("d", typed_cols["d"]),
        int_of("n", typed_cols["n"]), measure_of("bad", typed_cols["bad"]),
    ).collect()
    via_text = text.select(
        has_date_prefix("t"), parse_timestamp("t"), parse_measure("d"), parse_int("d"),
        parse_int("n"), parse_measure("bad"),
    ).collect()
    assert [tuple(r) for r in typed] == [tuple(r) for r in via_text]
    assert timestamp_of("x", T.StringType()) is not None


def test_durations_cut_each_side_to_whole_seconds(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2023, 7, 4, 8, 0, 0, 900000), dt.datetime(2023, 7, 4, 8, 1, 0, 100000))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    row = df.select(duration_minutes("a", "b"), exact_minutes("a", "b")).first()
    assert row[0] == 1.0
    assert abs(row[1] - 59.2 / 60) < 1e-12


def test_wall_clock_in_a_daylight_saving_gap(spark):
    """02:30 to 03:10 on 2023-03-12 is 40 minutes in hour 2, whatever the session zone."""
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2023, 3, 12, 2, 30), dt.datetime(2023, 3, 12, 3, 10))],
            "a timestamp_ntz, b timestamp_ntz",
        )
        row = df.select(duration_minutes("a", "b"), hour_of_day("a"), exact_minutes("a", "b")).first()
        assert row[0] == 40.0 and row[1] == 2 and row[2] == 40.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_weekday_sunday_is_zero(spark):
    df = one_column(spark, [dt.date(2023, 7, 2), dt.date(2023, 7, 3), dt.date(2023, 7, 7)], "d date")
    assert [r[0] for r in df.select(day_of_week("d")).collect()] == [0, 1, 5]


def test_round_half_up_ignores_binary_noise(spark):
    df = spark.createDataFrame([(1.0, 1.01), (-1.0, -1.01), (2.0, 2.0)], "a double, b double")
    mean = (F.col("a") + F.col("b")) / 2
    got = [r[0] for r in df.select(round_half_up(mean, 2, 10)).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("2.00")]


def test_trip_id_is_stable_and_separates_fields(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("ab", None)], "x string, y string")
    ids = [r[0] for r in df.select(trip_id_digest("x", "y")).collect()]
    assert len(set(ids)) == 3 and all(len(i) == 32 and i == i.lower() for i in ids)
    again = [r[0] for r in df.repartition(3).select(trip_id_digest("x", "y")).collect()]
    assert sorted(ids) == sorted(again)
