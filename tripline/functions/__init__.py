"""Column-level functions: parsing, time parts, rounding, ids.

Every function returns a ``Column`` built from Spark's built-in expressions,
so it stays inside whole-stage code generation and never calls Python per row.
"""

from tripline.functions.scalars import (
    date_prefix_of,
    day_of_week,
    duration_minutes,
    elapsed_error,
    exact_minutes,
    guarded_ratio,
    has_date_prefix,
    hour_of_day,
    int_of,
    measure_of,
    null_defaults,
    parse_int,
    parse_measure,
    parse_timestamp,
    regex_match,
    round_half_up,
    timestamp_of,
    trip_date,
    trip_id_digest,
)

__all__ = [
    "date_prefix_of",
    "day_of_week",
    "duration_minutes",
    "elapsed_error",
    "exact_minutes",
    "guarded_ratio",
    "has_date_prefix",
    "hour_of_day",
    "int_of",
    "measure_of",
    "null_defaults",
    "parse_int",
    "parse_measure",
    "parse_timestamp",
    "regex_match",
    "round_half_up",
    "timestamp_of",
    "trip_date",
    "trip_id_digest",
]
