"""Scalar column functions used across the pipeline.

Parsing never raises: malformed text becomes NULL through ``try_cast``, so the
pipeline behaves the same whether or not the session runs in ANSI mode.
Timestamps are wall-clock ``TIMESTAMP_NTZ`` values; every function here gives
the same answer in every session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A raw time text must begin with a date of this shape to be considered at all.
DATE_PREFIX = r"^\d{4}-\d{2}-\d{2}"

# The full grammar accepted as a local date-time: date, then optionally a space
# or 'T' and an h:m:s time whose fields may have one digit, then an optional
# fraction of a second. Anything else (zone suffixes, trailing text) is NULL.
LOCAL_DATETIME = r"^\d{4}-\d{2}-\d{2}([ T]\d{1,2}:\d{1,2}:\d{1,2}(\.\d+)?)?$"


# A number in decimal or scientific notation. A cast alone would also take '12d' or '0x1p3'.
DECIMAL_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def regex_match(c, pattern: str) -> Column:
    """True when the text matches the (Java) regular expression anywhere; NULL gives NULL."""
    return _col(c).rlike(pattern)


def has_date_prefix(c) -> Column:
    """True when the text starts with ``dddd-dd-dd``; NULL text gives NULL."""
    return regex_match(c, DATE_PREFIX)


def parse_timestamp(c) -> Column:
    """Text to ``TIMESTAMP_NTZ``; impossible dates and other text give NULL."""
    text = _col(c)
    return F.when(text.rlike(LOCAL_DATETIME), text.try_cast("timestamp_ntz"))


def parse_measure(c) -> Column:
    """Text to double; text that is no decimal number, NaN and infinities give NULL."""
    value = F.when(_col(c).rlike(DECIMAL_NUMBER), _col(c).try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def parse_int(c) -> Column:
    """Text to int through double, truncating toward zero: '132.9' gives 132.

    Non-numeric text, NaN, infinities and values outside the int range give NULL.
    """
    return parse_measure(c).try_cast("int")


# Typed source values are handled as their text form would be, without
# rendering and re-parsing that text: a stored timestamp always renders as a
# well-formed local date-time, and a stored number as text that parses back
# to the same double.
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DoubleType, T.DecimalType)


def date_prefix_of(c, dtype: T.DataType) -> Column:
    """``has_date_prefix`` of the value's text form, for a value of any type."""
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType, T.DateType)):
        return F.year(_col(c)).between(1, 9999)
    return has_date_prefix(_col(c).cast("string"))


def timestamp_of(c, dtype: T.DataType) -> Column:
    """``parse_timestamp`` of the value's text form, for a value of any type."""
    if isinstance(dtype, T.TimestampNTZType):
        return _col(c)
    if isinstance(dtype, (T.TimestampType, T.DateType)):
        return _col(c).cast("timestamp_ntz")
    return parse_timestamp(_col(c).cast("string"))


def measure_of(c, dtype: T.DataType) -> Column:
    """``parse_measure`` of the value's text form, for a value of any type."""
    if isinstance(dtype, _NUMERIC):
        value = _col(c).cast("double")
        return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)
    return parse_measure(_col(c).cast("string"))


def int_of(c, dtype: T.DataType) -> Column:
    """``parse_int`` of the value's text form, for a value of any type."""
    return measure_of(c, dtype).try_cast("int")


def duration_minutes(start, end) -> Column:
    """Minutes between two timestamps, each first cut to whole seconds."""
    return (F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))) / F.lit(60.0)


def exact_minutes(start, end) -> Column:
    """Exact minutes between two timestamps, fractions of a second included."""
    seconds = (_col(end) - _col(start)).cast("decimal(24,6)")
    return seconds.cast("double") / F.lit(60.0)


def elapsed_error(minutes, start, end) -> Column:
    """Absolute gap in minutes between a stored duration and the exact time between two timestamps."""
    return F.abs(_col(minutes) - exact_minutes(start, end))


def trip_date(c) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_col(c))


def hour_of_day(c) -> Column:
    """Hour 0..23 of a wall-clock timestamp."""
    return F.hour(_col(c))


def day_of_week(c) -> Column:
    """Weekday with Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(_col(c)) - F.lit(1)).cast("int")


def guarded_ratio(num, den) -> Column:
    """``num / den`` where ``den > 0``, else NULL."""
    den = _col(den)
    return F.when(den > 0, F.try_divide(_col(num), den))


def round_half_up(c, scale: int, precision: int = 18) -> Column:
    """Round half away from zero to ``scale`` decimals, as ``DECIMAL(precision, scale)``.

    The value is first fixed to 10 decimals, so binary floating-point noise
    (1.00499999... for 1.005) cannot flip a tie. NULL if the type is too small.
    """
    fixed = _col(c).try_cast("decimal(38,10)")
    return F.round(fixed, scale).try_cast(f"decimal({precision},{scale})")


def null_defaults(c, default) -> Column:
    """Replace NULL by a default value."""
    return F.coalesce(_col(c), F.lit(default))


def trip_id_digest(*cols) -> Column:
    """32-hex-digit MD5 of the given fields.

    Fields are rendered as text (time-zone independent for NTZ timestamps),
    NULLs get a marker that cannot be confused with a value, and a separator
    that no rendered field contains keeps distinct keys apart.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit("\\N")) for c in cols]
    return F.md5(F.concat_ws("\u001f", *parts))
