"""Properties checked on generated rows: deduplication, upsert and number parsing against
brute force, idempotence, and independence from partitioning and session time zone."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from support import assert_same_rows, data_dir
from tripline.functions import parse_int
from tripline.operators import clean as cleaning
from tripline.operators.merge import merge_upsert
from tripline.plans import queries
from tripline.schemas import SURVIVOR_ORDER, TRIP_FIELDS, TRIP_KEY

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

BASE_TIME = dt.datetime(2023, 7, 4, 8)

trip_rows = st.lists(
    st.fixed_dictionaries(
        {
            "cab_type": st.sampled_from(["yellow", "fhv"]),
            "pickup_at": st.sampled_from([BASE_TIME, BASE_TIME + dt.timedelta(minutes=1)]),
            "dropoff_at": st.just(BASE_TIME + dt.timedelta(minutes=30)),
            "pickup_zone_id": st.sampled_from([1, 2]),
            "dropoff_zone_id": st.sampled_from([3, 4, None]),
            "trip_distance": st.sampled_from([1.0, 2.5, None]),
            "fare_amount": st.sampled_from([5.0, 7.5, None]),
            "dispatching_base_num": st.sampled_from(["B00001", "B00002", "b00001", None]),
            "file_month": st.sampled_from([6, 7]),
        }
    ),
    min_size=1,
    max_size=25,
)


def to_df(spark, rows):
    names = TRIP_FIELDS.fieldNames()
    full = [dict(r, file_year=2023) for r in rows]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in full], TRIP_FIELDS)


def brute_dedupe(rows, per_period=True):
    """First row per key by the survivor order, NULLs last, in plain Python."""
    order = (("file_year", "file_month") if not per_period else ()) + SURVIVOR_ORDER
    key_cols = TRIP_KEY + (("file_year", "file_month") if per_period else ())
    best = {}
    for r in rows:
        r = dict({n: None for n in TRIP_FIELDS.fieldNames()}, **r, file_year=2023)
        k = tuple(r[c] for c in key_cols)
        rank = tuple((r[c] is None, r[c] if r[c] is not None else 0) for c in order)
        if k not in best or rank < best[k][0]:
            best[k] = (rank, r)
    return [tuple(r[n] for n in TRIP_FIELDS.fieldNames()) for _, r in best.values()]


@SETTINGS
@given(rows=trip_rows, parts=st.integers(1, 5))
def test_dedupe_matches_brute_force_and_is_stable(spark, rows, parts):
    df = to_df(spark, rows)
    once = cleaning.dedupe_trips(df)
    assert_same_rows(once, brute_dedupe(rows))
    assert_same_rows(cleaning.dedupe_trips(once), once.collect())
    assert_same_rows(cleaning.dedupe_trips(df.repartition(parts)), once.collect())
    assert_same_rows(cleaning.dedupe_trips(df, per_period=False), brute_dedupe(rows, per_period=False))


@SETTINGS
@given(
    target=st.dictionaries(st.sampled_from("abcdef"), st.integers(0, 9), max_size=6),
    source=st.dictionaries(st.sampled_from("abcdefgh"), st.integers(10, 19), max_size=6),
)
def test_upsert_matches_dict_update_and_is_idempotent(spark, target, source):
    schema = "k string, v bigint"
    t = spark.createDataFrame(sorted(target.items()), schema)
    s = spark.createDataFrame(sorted(source.items()), schema)
    merged = merge_upsert(t, s, ["k"])
    assert sorted(map(tuple, merged.collect())) == sorted({**target, **source}.items())
    assert sorted(map(tuple, merge_upsert(merged, s, ["k"]).collect())) == sorted(map(tuple, merged.collect()))


def test_summaries_do_not_depend_on_session_time_zone(spark):
    folder = data_dir("sf0.001")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = queries.zone_demand_trend(spark, folder).collect()
        ids = sorted(r[0] for r in queries.assign_trip_id(spark, folder).select("trip_id").collect())
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert_same_rows(queries.zone_demand_trend(spark, folder), utc)
        assert sorted(r[0] for r in queries.assign_trip_id(spark, folder).select("trip_id").collect()) == ids
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@SETTINGS
@given(values=st.lists(st.floats(allow_nan=True, allow_infinity=True, width=64), min_size=1, max_size=30))
def test_zone_parsing_truncates_like_python(spark, values):
    texts = [repr(v) if not math.isnan(v) and not math.isinf(v) else str(v) for v in values]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "s string").select(parse_int("s")).collect()]
    want = []
    for v in values:
        if math.isnan(v) or math.isinf(v) or not -(2**31) <= math.trunc(v) < 2**31:
            want.append(None)
        else:
            want.append(math.trunc(v))
    assert got == want
