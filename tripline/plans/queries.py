"""Ready-to-run queries over a source folder.

Each function takes a ``SparkSession`` and the folder holding the trip tables
(``yellow_trip_records``, ``green_trip_records``, ``fhv_trip_records``) and the
stored summary states (``prior_zone_demand``, ``prior_fare_profile``,
``prior_base_rank``), and returns a DataFrame. Queries that write tables do so
in a fresh warehouse under the session's shared folder and return what they
read back; the source folder is only ever read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.operators import analytics, clean as cleaning, forecast, planning, reports, summaries, traffic
from tripline.operators.merge import merge_upsert
from tripline.plans import jobs
from tripline.plans.tables import Warehouse
from tripline.schemas import (
    BASE_RANK,
    CLEAN_TRIPS,
    DEFAULT_PERIODS,
    FARE_PROFILE,
    MANAGED_TABLES,
    PERIOD_COLUMNS,
    SUMMARY_TABLES,
    TRIP_KEY,
    ZONE_DEMAND,
)
from tripline.sources import manifest, trip_files

PRIOR_TABLES = {
    ZONE_DEMAND.name: "prior_zone_demand",
    FARE_PROFILE.name: "prior_fare_profile",
    BASE_RANK.name: "prior_base_rank",
}

# Periods replaced by the backfill query: June 2023 through June 2024.
BACKFILL_PERIODS = tuple((2023, m) for m in range(6, 13)) + tuple((2024, m) for m in range(1, 7))


def _path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def _frames(spark: SparkSession, source_dir: str):
    return trip_files.read_class_sources(spark, jobs.sources_in(source_dir))


def raw_rows(spark: SparkSession, source_dir: str, periods=DEFAULT_PERIODS) -> DataFrame:
    """The all-text raw layout of the requested periods, built lazily from the sources."""
    return trip_files.build_raw(_frames(spark, source_dir), periods)


def raw_by_class(spark: SparkSession, source_dir: str, periods=DEFAULT_PERIODS) -> dict[str, DataFrame]:
    """Raw rows per class with source types kept; they clean like the text layout."""
    return trip_files.raw_frames(_frames(spark, source_dir), periods)


def trips(spark: SparkSession, source_dir: str, periods=DEFAULT_PERIODS) -> DataFrame:
    """The trip table of the requested periods, built lazily (no write)."""
    return cleaning.clean(raw_by_class(spark, source_dir, periods))


def _prior(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(_path(source_dir, PRIOR_TABLES[table]))


def _merged(spark: SparkSession, source_dir: str, spec, fresh: DataFrame) -> DataFrame:
    """The stored summary after merging a fresh one, without writing it."""
    return merge_upsert(_prior(spark, source_dir, spec.name), fresh, spec.key)


# Loading ---------------------------------------------------------------------


def source_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly file locations for 2023, all months and classes, under the source folder."""
    return manifest.source_manifest(spark, source_dir)


def skipped_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requested 2023 files that have no rows, which a load skips and reports."""
    return trip_files.skipped_files(spark, _frames(spark, source_dir), DEFAULT_PERIODS)


def normalize_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each source column maps to its raw column, and which names collide."""
    folded = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        frames = {t: spark.read.parquet(_path(source_dir, t)) for t in jobs.SOURCE_TABLES.values()}
    finally:
        spark.conf.set("spark.sql.caseSensitive", folded)
    return spark.createDataFrame(
        trip_files.column_mapping(frames),
        "table_name string, source_column string, column_name string, collides boolean",
    )


def raw_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load 2023 into the all-text raw table of a fresh warehouse and read it back."""
    wh = Warehouse.fresh(spark, "raw")
    jobs.load_raw_trips(spark, jobs.sources_in(source_dir), wh, DEFAULT_PERIODS)
    return wh.read(jobs.RAW_TABLE)


def load_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows written per period by the raw load and by the clean load of 2023."""
    wh = Warehouse.fresh(spark, "metrics")
    raw_report = jobs.load_raw_trips(spark, jobs.sources_in(source_dir), wh, DEFAULT_PERIODS)
    clean_report = jobs.write_clean_trips(spark, wh, None, DEFAULT_PERIODS)
    return raw_report.rows.unionByName(clean_report.rows)


# Cleaning --------------------------------------------------------------------


def conform_yellow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yellow raw rows of 2023 in the trip layout."""
    return cleaning.conform_yellow(raw_by_class(spark, source_dir))


def conform_green(spark: SparkSession, source_dir: str) -> DataFrame:
    """Green raw rows of 2023 in the trip layout."""
    return cleaning.conform_green(raw_by_class(spark, source_dir))


def conform_fhv(spark: SparkSession, source_dir: str) -> DataFrame:
    """For-hire raw rows of 2023 in the trip layout."""
    return cleaning.conform_fhv(raw_by_class(spark, source_dir))


def valid_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conformed rows of 2023 that pass the trip table's row test."""
    return cleaning.valid_trips(cleaning.conform_all(raw_by_class(spark, source_dir)))


def dedupe_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid rows of 2023, one per trip key within each file period."""
    return cleaning.dedupe_trips(valid_trips(spark, source_dir))


def dedupe_trips_global(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid rows of 2023, one per trip key over all periods, the earliest file winning."""
    return cleaning.dedupe_trips(valid_trips(spark, source_dir), per_period=False)


def assign_trip_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicated trips of 2023 with their stable trip id."""
    return cleaning.assign_trip_id(dedupe_trips(spark, source_dir))


def clean_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean 2023 into the trip table of a fresh warehouse and read it back."""
    wh = Warehouse.fresh(spark, "clean")
    jobs.write_clean_trips(spark, wh, raw_by_class(spark, source_dir), DEFAULT_PERIODS)
    return wh.read_spec(CLEAN_TRIPS)


def backfill_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip table of 2023 with June 2023 to June 2024 replaced by a backfill."""
    wh = Warehouse.fresh(spark, "backfill")
    jobs.write_clean_trips(spark, wh, raw_by_class(spark, source_dir), DEFAULT_PERIODS)
    jobs.backfill_periods(spark, wh, raw_by_class(spark, source_dir, BACKFILL_PERIODS), BACKFILL_PERIODS)
    return wh.read_spec(CLEAN_TRIPS)


def rejected_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows of 2023 per file and outcome: kept, or quarantined under the first rule they break."""
    return jobs.quarantine_rejects(Warehouse.fresh(spark, "rejects"), raw_rows(spark, source_dir))


def backfill_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows added, changed and left alone per summary and month, after a backfill of June 2023 to June 2024 into 2023."""
    wh = Warehouse.fresh(spark, "corrected")
    jobs.refresh_summaries(spark, wh, _stored_trips(spark, source_dir, wh))
    return jobs.backfill_summaries(spark, wh, raw_by_class(spark, source_dir, BACKFILL_PERIODS), BACKFILL_PERIODS)


# Summaries -------------------------------------------------------------------


def zone_demand_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly demand per pickup zone and date over the 2023 trips."""
    return summaries.zone_demand_trend(trips(spark, source_dir))


def fare_slot_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unrounded fare, tip and duration means per class, weekday and hour."""
    return summaries.fare_slot_stats(trips(spark, source_dir))


def class_baseline_fare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip-weighted mean fare per metered class."""
    return summaries.class_baseline_fare(trips(spark, source_dir))


def hourly_fare_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rounded fare profile with surge index per class, weekday and hour."""
    return summaries.hourly_fare_profile(trips(spark, source_dir))


def base_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily trips and revenue per for-hire base."""
    return summaries.base_daily_totals(trips(spark, source_dir))


def driver_revenue_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily base totals ranked by trip count within each date."""
    return summaries.driver_revenue_rank(trips(spark, source_dir))


# Stored summaries --------------------------------------------------------------


def _upsert(spark: SparkSession, source_dir: str, spec, fresh) -> DataFrame:
    wh = Warehouse.fresh(spark, "upsert")
    wh.adopt(spec, _path(source_dir, PRIOR_TABLES[spec.name]))
    jobs.merge_summary(wh, spec, fresh(trips(spark, source_dir)))
    return wh.read_spec(spec)


def upsert_zone_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored zone demand after merging the fresh one by key."""
    return _upsert(spark, source_dir, ZONE_DEMAND, summaries.zone_demand_trend)


def upsert_fare_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored fare profile after merging the fresh one by key."""
    return _upsert(spark, source_dir, FARE_PROFILE, summaries.hourly_fare_profile)


def upsert_base_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored base ranking after merging the fresh one by key."""
    return _upsert(spark, source_dir, BASE_RANK, summaries.driver_revenue_rank)


def _seeded_warehouse(spark: SparkSession, source_dir: str, label: str) -> Warehouse:
    wh = Warehouse.fresh(spark, label)
    for spec in SUMMARY_TABLES:
        wh.adopt(spec, _path(source_dir, PRIOR_TABLES[spec.name]))
    return wh


def _refreshed(spark: SparkSession, source_dir: str, label: str):
    """A seeded warehouse after refreshing its summaries from the 2023 trips.

    The trips are written once and the three summaries are derived from that
    table.
    """
    wh = _seeded_warehouse(spark, source_dir, label)
    report = jobs.refresh_summaries(spark, wh, _stored_trips(spark, source_dir, wh)).collect()
    return wh, report


def _stored_trips(spark: SparkSession, source_dir: str, wh: Warehouse) -> DataFrame:
    """The 2023 trips, cleaned once into the warehouse and read back."""
    wh.replace_spec(CLEAN_TRIPS, trips(spark, source_dir))
    return wh.read_spec(CLEAN_TRIPS)


def _stored_zone_demand(spark: SparkSession, source_dir: str, label: str) -> DataFrame:
    """The stored zone demand after merging the fresh one, written once and read back."""
    wh = Warehouse.fresh(spark, label)
    fresh = summaries.zone_demand_trend(trips(spark, source_dir))
    wh.replace_spec(ZONE_DEMAND, _merged(spark, source_dir, ZONE_DEMAND, fresh))
    return wh.read_spec(ZONE_DEMAND)


def refresh_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the three stored summaries from the 2023 trips; rows per table."""
    _, report = _refreshed(spark, source_dir, "refresh")
    return spark.createDataFrame(report, jobs.REFRESH_SCHEMA)


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load, clean and refresh 2023 in a fresh warehouse; rows of every table written."""
    wh = _seeded_warehouse(spark, source_dir, "full")
    return jobs.full_refresh(spark, jobs.sources_in(source_dir), wh, DEFAULT_PERIODS)


def ensure_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the managed tables when absent; their columns, types, positions and keys."""
    wh = _seeded_warehouse(spark, source_dir, "ensure")
    for spec in MANAGED_TABLES:
        wh.ensure(spec)
    keys = {s.name: set(s.key) for s in MANAGED_TABLES}
    rows = []
    for spec in MANAGED_TABLES:
        for i, f in enumerate(wh.read_spec(spec).schema.fields, start=1):
            rows.append((spec.name, f.name, f.dataType.simpleString().upper(), i, f.name in keys[spec.name]))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, position int, is_key boolean"
    )


# Reports ---------------------------------------------------------------------


def slice_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored zone demand rows of Mondays, hours 7 to 9."""
    return reports.slice_summary(upsert_zone_demand(spark, source_dir))


def busiest_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten zones by mean hourly trips on Monday mornings."""
    return reports.busiest_zones(upsert_zone_demand(spark, source_dir))


def surge_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yellow Friday fares and surge by hour, highest surge first."""
    return reports.surge_by_hour(upsert_fare_profile(spark, source_dir))


def top_bases(spark: SparkSession, source_dir: str) -> DataFrame:
    """First five bases by stored rank on 2023-07-04."""
    return reports.top_bases(upsert_base_rank(spark, source_dir), dt.date(2023, 7, 4))


# Quality ---------------------------------------------------------------------


# Estimates and analyses --------------------------------------------------------


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seasonal forecast of hourly trips per zone from the merged zone demand."""
    return analytics.demand_forecast(_stored_zone_demand(spark, source_dir, "forecast"))


def zone_demand_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zones ranked by how steady their hourly demand is across dates."""
    return analytics.zone_demand_consistency(_stored_zone_demand(spark, source_dir, "consistency"))


def monthly_zone_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fare revenue per pickup zone and calendar month."""
    return summaries.monthly_zone_revenue(trips(spark, source_dir))


def peak_revenue_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickup zones and hours of the day ranked by revenue, with their names."""
    return summaries.peak_revenue_windows(trips(spark, source_dir), spark.read.parquet(_path(source_dir, "zone_lookup")))


def borough_demand_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demand, revenue, fares and surge per pickup borough, class, weekday and hour."""
    zones = spark.read.parquet(_path(source_dir, "zone_lookup"))
    return planning.borough_demand_profile(trips(spark, source_dir), zones)


def underperforming_bases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly trips of for-hire bases in 2023, with the months far below a base's usual number flagged."""
    return planning.underperforming_bases(summaries.base_daily_totals(trips(spark, source_dir)), DEFAULT_PERIODS)


def demand_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gapless hourly series of 2023 per pickup zone, with features for a forecasting model."""
    return planning.demand_features(zone_demand_trend(spark, source_dir), dt.date(2023, 1, 1), dt.date(2023, 12, 31))


def demand_model(spark: SparkSession, source_dir: str, test_month: dt.date = dt.date(2023, 12, 1)) -> DataFrame:
    """Forecasts for every zone and hour of a month, by a model trained on the months before it and stored."""
    wh = Warehouse.fresh(spark, "model")
    wh.replace("demand_features", demand_features(spark, source_dir))
    features = wh.read("demand_features")
    wh.replace("demand_model", forecast.train(features, test_month), key=forecast.SLOT)
    asked = features.where(F.trunc("trip_date", "month") == F.lit(test_month))
    return forecast.forecast(asked, wh.read("demand_model"))


def zone_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, return trips and typical duration between every pair of zones in 2023."""
    return traffic.zone_flows(trips(spark, source_dir))


def vehicles_in_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most vehicles in use at once, and their minutes in use, per class and hour of 2023."""
    return traffic.vehicles_in_use(dedupe_trips_global(spark, source_dir))


def coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of hours of 2023 without a trip, per class."""
    return traffic.coverage_gaps(trips(spark, source_dir), dt.date(2023, 1, 1), dt.date(2023, 12, 31))


def surge_predictability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fare slots ranked by how stable their weekly surge index is."""
    return analytics.surge_predictability(
        trips(spark, source_dir), _prior(spark, source_dir, FARE_PROFILE.name)
    )

