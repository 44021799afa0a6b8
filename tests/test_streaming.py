"""The file stream ends equal to the batch pipeline, across a stop and restart."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from support import assert_same_rows
from tripline.operators import clean as cleaning
from tripline.operators.summaries import zone_demand_trend
from tripline.sources.trip_files import build_raw, raw_frames, read_class_sources
from tripline.streaming import TripStream


def yellow_file(folder, year, month, rows):
    """A made-up yellow monthly file: (pickup, minutes, zone, fare) per row."""
    name = f"yellow_tripdata_{year:04d}-{month:02d}.parquet"
    pickups = [p for p, _, _, _ in rows]
    table = pa.table({
        "VendorID": pa.array([1] * len(rows), pa.int64()),
        "tpep_pickup_datetime": pa.array(pickups, pa.timestamp("us")),
        "tpep_dropoff_datetime": pa.array([p + dt.timedelta(minutes=m) for p, m, _, _ in rows], pa.timestamp("us")),
        "PULocationID": pa.array([z for _, _, z, _ in rows], pa.int64()),
        "DOLocationID": pa.array([7] * len(rows), pa.int64()),
        "trip_distance": pa.array([1.5] * len(rows)),
        "fare_amount": pa.array([f for _, _, _, f in rows]),
        "tip_amount": pa.array([1.0] * len(rows)),
        "total_amount": pa.array([f + 2 for _, _, _, f in rows]),
        "source_file": pa.array([name] * len(rows)),
    })
    path = folder / name
    pq.write_table(table, str(path))
    return str(path)


def fhv_file(folder, year, month, rows):
    """A made-up for-hire monthly file with text times: (pickup text, base) per row."""
    name = f"fhv_tripdata_{year:04d}-{month:02d}.parquet"
    table = pa.table({
        "dispatching_base_num": [b for _, b in rows],
        "pickup_datetime": [p for p, _ in rows],
        "dropOff_datetime": ["2023-07-04 09:30:00"] * len(rows),
        "PUlocationID": [12.0] * len(rows),
        "DOlocationID": [13.0] * len(rows),
        "source_file": [name] * len(rows),
    })
    path = folder / name
    pq.write_table(table, str(path))
    return str(path)


def test_stream_matches_batch_after_restart(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    t = dt.datetime(2023, 6, 30, 23, 50)
    files = [yellow_file(landing, 2023, 6, [(t, 20, 5, 10.0), (t, 20, 5, 12.0), (t, 30, 6, 7.0)])]
    files.append(fhv_file(landing, 2023, 7, [("2023-07-04 9:00:00", "B00002"), ("2023-07-04T09:00:00", "B00001"),
                                             ("n/a", "B00003")]))
    unnamed = landing / "notes.parquet"  # made up: an arriving file whose name tells no class and month
    pq.write_table(pa.table({"x": [1]}), str(unnamed))
    root = str(tmp_path / "tables")
    first = TripStream(spark, str(landing), root).start(max_files_per_trigger=1)
    first.awaitTermination()
    # A late file: July yellow trips, one picked up in June, in the same zone-hour as June's rows.
    files.append(yellow_file(landing, 2023, 7, [(t, 20, 5, 30.0), (dt.datetime(2023, 7, 1, 1), 15, 5, 8.0)]))
    stream = TripStream(spark, str(landing), root)
    second = stream.start(max_files_per_trigger=1)
    second.awaitTermination()

    frames = read_class_sources(spark, {"yellow": [f for f in files if "yellow" in f],
                                        "fhv": [f for f in files if "fhv" in f]})
    periods = [(2023, 6), (2023, 7)]
    batch_raw = build_raw(frames, periods)
    assert stream.raw().columns == batch_raw.columns
    assert_same_rows(stream.raw(), batch_raw.collect())
    batch_trips = cleaning.clean(raw_frames(frames, periods))
    assert_same_rows(stream.trips().drop("loaded_at"), batch_trips.drop("loaded_at").collect())
    assert_same_rows(stream.zone_demand(), zone_demand_trend(batch_trips).collect())
    june_hour = [r for r in stream.zone_demand().collect() if r["trip_date"] == dt.date(2023, 6, 30)]
    assert [r["trip_count"] for r in june_hour if r["pickup_zone_id"] == 5] == [2]
    assert [r["path"].rsplit("/", 1)[1] for r in stream.ignored_files().collect()] == ["notes.parquet"]


def test_a_late_class_leaves_other_trips_of_its_month(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    t = dt.datetime(2023, 7, 4, 9)
    yellow_file(landing, 2023, 7, [(t, 20, 5, 10.0)])
    stream = TripStream(spark, str(landing), str(tmp_path / "tables"))
    stream.start().awaitTermination()
    stored = {f for f in stream.trips().inputFiles() if "yellow" in f}
    fhv_file(landing, 2023, 7, [("2023-07-04 09:00:00", "B00001")])
    stream.start().awaitTermination()
    assert stored and stored <= set(stream.trips().inputFiles())
    # More yellow rows of the month, in a second made-up file: they are cleaned together with the first ones.
    more = landing / "later"
    more.mkdir()
    yellow_file(more, 2023, 7, [(t, 20, 5, 8.0), (t, 30, 6, 9.0)])
    stream.start().awaitTermination()
    got = sorted((r["cab_type"], r["pickup_zone_id"], r["fare_amount"]) for r in stream.trips().collect() if r["cab_type"] == "yellow")
    assert got == [("yellow", 5, 8.0), ("yellow", 6, 9.0)]
    assert sorted((r["pickup_zone_id"], r["trip_count"]) for r in stream.zone_demand().collect()) == [(5, 1), (6, 1)]
