"""Expected-result SQL (DuckDB dialect) stating what the queries return.

The statements run over the source tables registered as views under their
own names (yellow_trip_records, green_trip_records, fhv_trip_records,
prior_zone_demand, prior_fare_profile, prior_base_rank) and restate each
query independently of the Spark code: text parsing by regular expressions,
validation, deduplication by ``row_number``, and the summaries. Tests compare
every query with its statement here. Queries whose output depends on write
time or on estimation (loaded_at, sketches) have no statement.
"""

from __future__ import annotations

# The twelve file periods of 2023, the default of every query.
_MONTHS = range(1, 13)


def _files(cab_type: str) -> str:
    return ", ".join(f"'{cab_type}_tripdata_2023-{m:02d}.parquet'" for m in _MONTHS)


# A local date-time: date, then optionally a space or T and an h:m:s time whose
# fields may have one digit, then an optional fraction of a second.
_DATETIME = r"^(\d{4}-\d{2}-\d{2})(?:[ T](\d{1,2}):(\d{1,2}):(\d{1,2})(?:\.(\d+))?)?$"


def _parse_ts(s: str) -> str:
    def g(i: int) -> str:
        return f"regexp_extract({s}, '{_DATETIME}', {i})"

    h = f"coalesce(try_cast(nullif({g(2)}, '') AS BIGINT), 0)"
    mi = f"coalesce(try_cast(nullif({g(3)}, '') AS BIGINT), 0)"
    se = f"coalesce(try_cast(nullif({g(4)}, '') AS BIGINT), 0)"
    frac = f"coalesce(try_cast(nullif(rpad(substr({g(5)}, 1, 6), 6, '0'), '000000') AS BIGINT), 0)"
    micros = f"(({h} * 3600 + {mi} * 60 + {se}) * 1000000 + {frac})"
    return (
        f"CASE WHEN regexp_matches({s}, '{_DATETIME}') "
        f"AND try_cast({g(1)} AS DATE) IS NOT NULL AND {h} < 24 AND {mi} < 60 AND {se} < 60 "
        f"THEN CAST(CAST({g(1)} AS DATE) AS TIMESTAMP) + to_microseconds({micros}) END"
    )


def _num(col: str) -> str:
    v = f"try_cast(CAST({col} AS VARCHAR) AS DOUBLE)"
    return f"CASE WHEN isnan({v}) OR isinf({v}) THEN NULL ELSE {v} END"


def _int(col: str) -> str:
    return f"try_cast(trunc({_num(col)}) AS INTEGER)"


def _period(part: int) -> str:
    return f"CAST(regexp_extract(source_file, '_tripdata_(\\d{{4}})-(\\d{{2}})\\.parquet$', {part}) AS INTEGER)"


def _conform(cab_type: str, table: str, pickup: str, dropoff: str, metered: bool) -> str:
    pu, do = f"CAST({pickup} AS VARCHAR)", f"CAST({dropoff} AS VARCHAR)"
    pu_at, do_at = _parse_ts(pu), _parse_ts(do)
    if metered:
        measures = (
            f"{_num('trip_distance')} AS trip_distance, {_num('fare_amount')} AS fare_amount, "
            f"{_num('tip_amount')} AS tip_amount, {_num('total_amount')} AS total_amount, "
            f"{_int('passenger_count')} AS passenger_count"
        )
        base, vendor = "CAST(NULL AS VARCHAR)", "CAST(vendorid AS VARCHAR)"
    else:
        measures = (
            "CAST(NULL AS DOUBLE) AS trip_distance, CAST(NULL AS DOUBLE) AS fare_amount, "
            "CAST(NULL AS DOUBLE) AS tip_amount, CAST(NULL AS DOUBLE) AS total_amount, "
            "CAST(NULL AS INTEGER) AS passenger_count"
        )
        base, vendor = "CAST(dispatching_base_num AS VARCHAR)", "CAST(NULL AS VARCHAR)"
    body = f"""
    SELECT cab_type, pickup_at, dropoff_at, pickup_zone_id, dropoff_zone_id, trip_distance,
           fare_amount, tip_amount, total_amount, passenger_count,
           (epoch(date_trunc('second', dropoff_at)) - epoch(date_trunc('second', pickup_at))) / CAST(60 AS DOUBLE)
             AS trip_duration_min,
           dispatching_base_num, file_year, file_month, vendor_id
    FROM (
      SELECT '{cab_type}' AS cab_type, {pu_at} AS pickup_at, {do_at} AS dropoff_at,
             {_int('pulocationid')} AS pickup_zone_id, {_int('dolocationid')} AS dropoff_zone_id,
             {measures}, {base} AS dispatching_base_num,
             {_period(1)} AS file_year, {_period(2)} AS file_month, {vendor} AS vendor_id
      FROM {table}
      WHERE source_file IN ({_files(cab_type)})
        AND regexp_matches({pu}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}')
        AND regexp_matches({do}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}')
    ) t"""
    if metered:
        body += "\n    WHERE fare_amount > 0 AND trip_distance > 0 AND total_amount > 0"
    return body


_CONFORMED = {
    "yellow": _conform("yellow", "yellow_trip_records", "tpep_pickup_datetime", "tpep_dropoff_datetime", True),
    "green": _conform("green", "green_trip_records", "lpep_pickup_datetime", "lpep_dropoff_datetime", True),
    "fhv": _conform("fhv", "fhv_trip_records", "pickup_datetime", "dropoff_datetime", False),
}

_ORDER = (
    "dropoff_zone_id, trip_distance, fare_amount, tip_amount, total_amount, passenger_count, "
    "trip_duration_min, dispatching_base_num, vendor_id"
)
_ORDER_NULLS_LAST = ", ".join(f"{c.strip()} ASC NULLS LAST" for c in _ORDER.split(","))
_KEY = "cab_type, pickup_at, dropoff_at, pickup_zone_id"
_TRIP_ID = (
    "md5(concat_ws(chr(31), cab_type, CAST(pickup_at AS VARCHAR), CAST(dropoff_at AS VARCHAR), "
    "CAST(pickup_zone_id AS VARCHAR), CAST(file_year AS VARCHAR), CAST(file_month AS VARCHAR)))"
)

# Conformed classes, valid rows, per-period survivors and the trip table.
TRIPS_CTE = f"""
WITH conf_yellow AS ({_CONFORMED['yellow']}),
conf_green AS ({_CONFORMED['green']}),
conf_fhv AS ({_CONFORMED['fhv']}),
conformed AS (
  SELECT * FROM conf_yellow UNION ALL SELECT * FROM conf_green UNION ALL SELECT * FROM conf_fhv
),
valid AS (
  SELECT * FROM conformed
  WHERE pickup_at >= TIMESTAMP '2019-01-01 00:00:00' AND pickup_at < TIMESTAMP '2025-01-01 00:00:00'
    AND dropoff_at > pickup_at AND trip_duration_min BETWEEN 1 AND 300
    AND pickup_zone_id BETWEEN 1 AND 263 AND dropoff_zone_id BETWEEN 1 AND 263
),
deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {_KEY}, file_year, file_month ORDER BY {_ORDER_NULLS_LAST}) AS rn
    FROM valid) WHERE rn = 1
),
trips AS (SELECT *, {_TRIP_ID} AS trip_id FROM deduped),
zone_demand AS (
  SELECT pickup_zone_id, CAST(pickup_at AS DATE) AS trip_date, CAST(hour(pickup_at) AS INTEGER) AS hour_of_day,
         count(*) AS trip_count,
         CAST(round(CAST(avg(fare_amount) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS avg_fare,
         CAST(round(CAST(avg(trip_distance) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS avg_distance,
         CAST(round(CAST(avg(CASE WHEN fare_amount > 0 AND tip_amount IS NOT NULL
                                  THEN tip_amount / fare_amount END) AS DECIMAL(38,10)), 4) AS DECIMAL(10,4))
           AS avg_tip_pct
  FROM trips WHERE cab_type IN ('yellow', 'green') AND pickup_zone_id IS NOT NULL
  GROUP BY ALL
),
slots AS (
  SELECT cab_type, CAST(dayofweek(pickup_at) AS INTEGER) AS day_of_week,
         CAST(hour(pickup_at) AS INTEGER) AS hour_of_day, count(*) AS trip_count,
         avg(fare_amount) AS avg_fare, avg(tip_amount) AS avg_tip_amount,
         avg(trip_duration_min) AS avg_duration_min
  FROM trips WHERE cab_type IN ('yellow', 'green') AND fare_amount IS NOT NULL
  GROUP BY ALL
),
baseline AS (
  SELECT cab_type, avg(fare_amount) AS baseline_fare
  FROM trips WHERE cab_type IN ('yellow', 'green') AND fare_amount IS NOT NULL GROUP BY cab_type
),
fare_profile AS (
  SELECT s.cab_type, s.day_of_week, s.hour_of_day, s.trip_count,
         CAST(round(CAST(s.avg_fare AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS avg_fare,
         CAST(round(CAST(s.avg_tip_amount AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS avg_tip_amount,
         CAST(round(CAST(s.avg_duration_min AS DECIMAL(38,10)), 1) AS DECIMAL(18,1)) AS avg_duration_min,
         CAST(round(CAST(s.avg_fare / nullif(b.baseline_fare, 0) AS DECIMAL(38,10)), 3) AS DECIMAL(18,3))
           AS surge_index
  FROM slots s JOIN baseline b USING (cab_type)
),
base_daily AS (
  SELECT dispatching_base_num, CAST(pickup_at AS DATE) AS trip_date, count(*) AS trip_count,
         CAST(round(CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS total_revenue,
         CAST(round(CAST(coalesce(avg(total_amount), 0) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS avg_fare
  FROM trips WHERE cab_type = 'fhv' AND dispatching_base_num IS NOT NULL
  GROUP BY ALL
),
base_rank AS (
  SELECT *, CAST(rank() OVER (PARTITION BY trip_date ORDER BY trip_count DESC) AS INTEGER) AS revenue_rank
  FROM base_daily
),
merged_zone_demand AS (
  SELECT p.* FROM prior_zone_demand p
  WHERE NOT EXISTS (SELECT 1 FROM zone_demand z WHERE z.pickup_zone_id = p.pickup_zone_id
                    AND z.trip_date = p.trip_date AND z.hour_of_day = p.hour_of_day)
  UNION ALL SELECT * FROM zone_demand
),
merged_fare_profile AS (
  SELECT p.* FROM prior_fare_profile p
  WHERE NOT EXISTS (SELECT 1 FROM fare_profile f WHERE f.cab_type = p.cab_type
                    AND f.day_of_week = p.day_of_week AND f.hour_of_day = p.hour_of_day)
  UNION ALL SELECT * FROM fare_profile
),
merged_base_rank AS (
  SELECT p.* FROM prior_base_rank p
  WHERE NOT EXISTS (SELECT 1 FROM base_rank r WHERE r.dispatching_base_num = p.dispatching_base_num
                    AND r.trip_date = p.trip_date)
  UNION ALL SELECT * FROM base_rank
)
"""

_TRIP_COLUMNS = (
    "cab_type, pickup_at, dropoff_at, pickup_zone_id, dropoff_zone_id, trip_distance, fare_amount, "
    "tip_amount, total_amount, passenger_count, trip_duration_min, dispatching_base_num, file_year, "
    "file_month, vendor_id"
)


def _q(tail: str) -> str:
    return TRIPS_CTE + tail


CONFORM_YELLOW_SQL = _q("SELECT * FROM conf_yellow")
CONFORM_GREEN_SQL = _q("SELECT * FROM conf_green")
CONFORM_FHV_SQL = _q("SELECT * FROM conf_fhv")
VALID_TRIPS_SQL = _q("SELECT * FROM valid")
DEDUPE_TRIPS_SQL = _q("SELECT * FROM deduped")
DEDUPE_TRIPS_GLOBAL_SQL = _q(
    f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {_KEY} "
    f"ORDER BY file_year, file_month, {_ORDER_NULLS_LAST}) AS rn FROM valid) WHERE rn = 1"
)
ASSIGN_TRIP_ID_SQL = _q("SELECT * FROM trips")
ZONE_DEMAND_TREND_SQL = _q("SELECT * FROM zone_demand")
FARE_SLOT_STATS_SQL = _q("SELECT * FROM slots")
CLASS_BASELINE_FARE_SQL = _q("SELECT * FROM baseline")
HOURLY_FARE_PROFILE_SQL = _q("SELECT * FROM fare_profile")
BASE_DAILY_TOTALS_SQL = _q("SELECT * FROM base_daily")
DRIVER_REVENUE_RANK_SQL = _q("SELECT * FROM base_rank")
UPSERT_ZONE_DEMAND_SQL = _q("SELECT * FROM merged_zone_demand")
UPSERT_FARE_PROFILE_SQL = _q("SELECT * FROM merged_fare_profile")
UPSERT_BASE_RANK_SQL = _q("SELECT * FROM merged_base_rank")
SLICE_SUMMARY_SQL = _q(
    "SELECT * FROM merged_zone_demand WHERE dayofweek(trip_date) = 1 AND hour_of_day BETWEEN 7 AND 9"
)
BUSIEST_ZONES_SQL = _q(
    "SELECT pickup_zone_id, CAST(round(CAST(avg(trip_count) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS avg_trips "
    "FROM merged_zone_demand WHERE dayofweek(trip_date) = 1 AND hour_of_day BETWEEN 7 AND 9 "
    "GROUP BY pickup_zone_id ORDER BY avg_trips DESC, pickup_zone_id LIMIT 10"
)
SURGE_BY_HOUR_SQL = _q(
    "SELECT hour_of_day, avg_fare, surge_index FROM merged_fare_profile "
    "WHERE cab_type = 'yellow' AND day_of_week = 5 ORDER BY surge_index DESC NULLS FIRST, hour_of_day"
)
TOP_BASES_SQL = _q(
    "SELECT dispatching_base_num, trip_count, revenue_rank FROM merged_base_rank "
    "WHERE trip_date = DATE '2023-07-04' ORDER BY revenue_rank, dispatching_base_num LIMIT 5"
)
REFRESH_SUMMARIES_SQL = _q(
    "SELECT 'zone_demand_trend' AS table_name, (SELECT count(*) FROM zone_demand) AS source_rows, "
    "(SELECT count(*) FROM merged_zone_demand) AS table_rows "
    "UNION ALL SELECT 'hourly_fare_profile', (SELECT count(*) FROM fare_profile), "
    "(SELECT count(*) FROM merged_fare_profile) "
    "UNION ALL SELECT 'driver_revenue_rank', (SELECT count(*) FROM base_rank), "
    "(SELECT count(*) FROM merged_base_rank)"
)
CHECK_SUMMARY_KEYS_SQL = _q(
    "SELECT 'zone_demand_trend' AS table_name, count(*) AS row_count, "
    "count(DISTINCT (pickup_zone_id, trip_date, hour_of_day)) AS distinct_keys, "
    "count(*) FILTER (WHERE pickup_zone_id IS NULL OR trip_date IS NULL OR hour_of_day IS NULL) AS null_keys "
    "FROM merged_zone_demand "
    "UNION ALL SELECT 'hourly_fare_profile', count(*), count(DISTINCT (cab_type, day_of_week, hour_of_day)), "
    "count(*) FILTER (WHERE cab_type IS NULL OR day_of_week IS NULL OR hour_of_day IS NULL) "
    "FROM merged_fare_profile "
    "UNION ALL SELECT 'driver_revenue_rank', count(*), count(DISTINCT (dispatching_base_num, trip_date)), "
    "count(*) FILTER (WHERE dispatching_base_num IS NULL OR trip_date IS NULL) FROM merged_base_rank"
)
PROFILE_CLASSES_SQL = _q(
    "SELECT cab_type, count(*) AS total_rows, min(pickup_at) AS min_pickup, max(pickup_at) AS max_pickup "
    "FROM trips GROUP BY cab_type ORDER BY total_rows DESC, cab_type"
)
PROFILE_NULLS_SQL = _q(
    "SELECT count(*) AS total_rows, count(*) FILTER (WHERE pickup_at IS NULL) AS null_pickup, "
    "count(*) FILTER (WHERE dropoff_at IS NULL) AS null_dropoff, "
    "count(*) FILTER (WHERE pickup_zone_id IS NULL) AS null_pu_zone, "
    "count(*) FILTER (WHERE dropoff_zone_id IS NULL) AS null_do_zone, "
    "count(*) FILTER (WHERE trip_distance IS NULL) AS null_distance, "
    "count(*) FILTER (WHERE fare_amount IS NULL) AS null_fare FROM trips"
)
PROFILE_AVERAGES_SQL = _q(
    "SELECT cab_type, round_even(avg(trip_distance), 0) AS avg_distance, "
    "round_even(avg(fare_amount), 0) AS avg_fare, round_even(avg(trip_duration_min), 0) AS avg_duration "
    "FROM trips GROUP BY cab_type"
)
CHECK_VALUE_RANGES_SQL = _q(
    "SELECT * FROM conformed WHERE coalesce(trip_distance <= 0 OR fare_amount <= 0 OR total_amount <= 0 "
    "OR trip_duration_min <= 0 OR trip_duration_min > 300, false)"
)
_ZONE_BOUNDS = (
    "SELECT * FROM conformed WHERE (pickup_zone_id IS NOT NULL AND pickup_zone_id NOT BETWEEN 1 AND 263) "
    "OR (dropoff_zone_id IS NOT NULL AND dropoff_zone_id NOT BETWEEN 1 AND 263)"
)
CHECK_ZONE_BOUNDS_SQL = _q(_ZONE_BOUNDS)
SAMPLE_VIOLATIONS_SQL = _q(
    f"SELECT * FROM ({_ZONE_BOUNDS}) ORDER BY "
    + ", ".join(f"{c.strip()} ASC NULLS LAST" for c in _TRIP_COLUMNS.split(","))
    + " LIMIT 50"
)
CHECK_DURATION_SQL = _q(
    "SELECT * FROM (SELECT trip_id, pickup_at, dropoff_at, trip_duration_min, "
    "(epoch_us(dropoff_at) - epoch_us(pickup_at)) / 60000000.0::DOUBLE AS actual_duration FROM trips) "
    "WHERE abs(trip_duration_min - actual_duration) > 1"
)
CHECK_DUPLICATES_SQL = _q(
    f"SELECT {_KEY}, count(*) AS cnt FROM trips GROUP BY {_KEY} HAVING count(*) > 1"
)
RECONCILE_SUMMARY_COUNTS_SQL = _q(
    "SELECT table_name, summary_trips, source_trips, summary_trips = source_trips AS matches FROM ("
    "SELECT 'zone_demand_trend' AS table_name, "
    "CAST((SELECT coalesce(sum(trip_count), 0) FROM zone_demand) AS BIGINT) AS summary_trips, "
    "(SELECT count(*) FROM trips WHERE cab_type IN ('yellow', 'green') AND pickup_zone_id IS NOT NULL) "
    "AS source_trips "
    "UNION ALL SELECT 'hourly_fare_profile', CAST((SELECT coalesce(sum(trip_count), 0) FROM fare_profile) AS BIGINT), "
    "(SELECT count(*) FROM trips WHERE cab_type IN ('yellow', 'green') AND fare_amount IS NOT NULL) "
    "UNION ALL SELECT 'driver_revenue_rank', CAST((SELECT coalesce(sum(trip_count), 0) FROM base_rank) AS BIGINT), "
    "(SELECT count(*) FROM trips WHERE cab_type = 'fhv' AND dispatching_base_num IS NOT NULL))"
)
ZONE_FLOWS_SQL = _q(
    "SELECT a.pickup_zone_id, a.dropoff_zone_id, a.n AS trip_count, coalesce(b.n, 0) AS return_trips, "
    "a.n / sum(a.n) OVER (PARTITION BY a.pickup_zone_id) AS pickup_share, a.m AS median_duration_min "
    "FROM (SELECT pickup_zone_id, dropoff_zone_id, count(*) AS n, quantile_disc(trip_duration_min, 0.5) AS m FROM trips GROUP BY ALL) a "
    "LEFT JOIN (SELECT pickup_zone_id, dropoff_zone_id, count(*) AS n FROM trips GROUP BY ALL) b "
    "ON a.pickup_zone_id = b.dropoff_zone_id AND a.dropoff_zone_id = b.pickup_zone_id"
)
COVERAGE_GAPS_SQL = _q(
    "SELECT cab_type, min(h) AS gap_start, count(*) AS gap_hours FROM ("
    "SELECT cab_type, h, h - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY cab_type ORDER BY h) AS run "
    "FROM (SELECT unnest(['yellow', 'green', 'fhv']) AS cab_type), "
    "generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2023-12-31 23:00:00', INTERVAL 1 HOUR) AS s(h) "
    "WHERE (cab_type, h) NOT IN (SELECT (cab_type, date_trunc('hour', pickup_at)) FROM trips)) GROUP BY cab_type, run"
)
SKIPPED_FILES_SQL = """
SELECT c.cab_type, CAST(2023 AS INTEGER) AS file_year, CAST(m AS INTEGER) AS file_month,
       c.cab_type || '_tripdata_2023-' || lpad(CAST(m AS VARCHAR), 2, '0') || '.parquet' AS file_name
FROM (VALUES ('yellow'), ('green'), ('fhv')) AS c(cab_type), range(1, 13) AS months(m)
WHERE NOT EXISTS (
  SELECT 1 FROM (
    SELECT 'yellow' AS cab_type, source_file FROM yellow_trip_records
    UNION ALL SELECT 'green', source_file FROM green_trip_records
    UNION ALL SELECT 'fhv', source_file FROM fhv_trip_records) f
  WHERE f.cab_type = c.cab_type
    AND f.source_file = c.cab_type || '_tripdata_2023-' || lpad(CAST(m AS VARCHAR), 2, '0') || '.parquet')
"""
LOAD_METRICS_SQL = _q(
    "SELECT 'raw_trips' AS table_name, file_year, file_month, count(*) AS row_count FROM ("
    f"SELECT {_period(1)} AS file_year, {_period(2)} AS file_month FROM yellow_trip_records "
    f"WHERE source_file IN ({_files('yellow')}) "
    f"UNION ALL SELECT {_period(1)}, {_period(2)} FROM green_trip_records WHERE source_file IN ({_files('green')}) "
    f"UNION ALL SELECT {_period(1)}, {_period(2)} FROM fhv_trip_records WHERE source_file IN ({_files('fhv')})"
    ") GROUP BY ALL "
    "UNION ALL SELECT 'clean_trips', file_year, file_month, count(*) FROM trips GROUP BY ALL"
)

# Statements by query name.
ORACLES: dict[str, str] = {
    "conform_yellow": CONFORM_YELLOW_SQL,
    "conform_green": CONFORM_GREEN_SQL,
    "conform_fhv": CONFORM_FHV_SQL,
    "valid_trips": VALID_TRIPS_SQL,
    "dedupe_trips": DEDUPE_TRIPS_SQL,
    "dedupe_trips_global": DEDUPE_TRIPS_GLOBAL_SQL,
    "assign_trip_id": ASSIGN_TRIP_ID_SQL,
    "zone_demand_trend": ZONE_DEMAND_TREND_SQL,
    "fare_slot_stats": FARE_SLOT_STATS_SQL,
    "class_baseline_fare": CLASS_BASELINE_FARE_SQL,
    "hourly_fare_profile": HOURLY_FARE_PROFILE_SQL,
    "base_daily_totals": BASE_DAILY_TOTALS_SQL,
    "driver_revenue_rank": DRIVER_REVENUE_RANK_SQL,
    "upsert_zone_demand": UPSERT_ZONE_DEMAND_SQL,
    "upsert_fare_profile": UPSERT_FARE_PROFILE_SQL,
    "upsert_base_rank": UPSERT_BASE_RANK_SQL,
    "slice_summary": SLICE_SUMMARY_SQL,
    "busiest_zones": BUSIEST_ZONES_SQL,
    "surge_by_hour": SURGE_BY_HOUR_SQL,
    "top_bases": TOP_BASES_SQL,
    "refresh_summaries": REFRESH_SUMMARIES_SQL,
    "skipped_files": SKIPPED_FILES_SQL,
    "load_metrics": LOAD_METRICS_SQL,
    "zone_flows": ZONE_FLOWS_SQL,
    "coverage_gaps": COVERAGE_GAPS_SQL,
}
