"""An outcome for every raw row: kept as a trip, or the first rule of cleaning that it breaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.operators.clean import (
    _survivor_order,
    has_known_zones,
    has_valid_duration,
    in_pickup_window,
    is_chronological,
    read_trips,
    union_classes,
)
from tripline.schemas import CLASS_LAYOUTS, PERIOD_COLUMNS, TRIP_FIELDS, TRIP_KEY

KEPT, DUPLICATE = "kept", "duplicate"


def _fails(test: Column) -> Column:
    return ~F.coalesce(test, F.lit(False))


def first_broken_rule(dated: Column, paid: Column) -> Column:
    """The first rule that a row in the trip layout breaks, NULL if none; duplicates are not looked for.

    ``dated`` and ``paid`` are the two tests that only raw values can tell.
    """
    timed = dated & F.col("pickup_at").isNotNull() & F.col("dropoff_at").isNotNull()
    rules = {
        "bad_time": timed,
        "bad_amount": paid,
        "outside_window": in_pickup_window(),
        "bad_order": is_chronological(),
        "bad_duration": has_valid_duration(),
        "bad_zone": has_known_zones(),
    }
    return F.coalesce(*[F.when(_fails(test), F.lit(name)) for name, test in rules.items()])


def outcomes(raw: DataFrame) -> DataFrame:
    """``raw`` (the all-text layout of all classes) with the column ``outcome``.

    Of valid rows with the same trip key in one file period, one is kept, the
    same as when cleaning. Copies are first told apart within each input
    partition and only the best of each of these are compared with one
    another, so that a trip delivered millions of times is never gathered in
    one task.
    """
    parts = [read_trips(raw, layout, F.struct("*").alias("raw")) for layout in CLASS_LAYOUTS.values()]
    rows = union_classes(*parts)
    judged = rows.select("raw", *TRIP_FIELDS.fieldNames(), first_broken_rule(F.col("dated"), F.col("paid")).alias("broken"))

    valid = judged.where("broken IS NULL").withColumn("part", F.spark_partition_id())
    # Spark sorts by a short prefix of the first key column, so the one with the most values comes first.
    key = ["pickup_at", *[k for k in TRIP_KEY if k != "pickup_at"], *PERIOD_COLUMNS]
    here = Window.partitionBy(*key, "part").orderBy(*_survivor_order())
    best = valid.withColumn("part", F.when(F.row_number().over(here) > 1, F.col("part")))
    overall = Window.partitionBy(*key, "part").orderBy(*_survivor_order())
    first = F.col("part").isNull() & (F.row_number().over(overall) == 1)
    told = best.select("raw", F.when(first, KEPT).otherwise(DUPLICATE).alias("outcome"))
    broken = judged.where("broken IS NOT NULL").select("raw", F.col("broken").alias("outcome"))
    return told.unionByName(broken).select("raw.*", "outcome")
