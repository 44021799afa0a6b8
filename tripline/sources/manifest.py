"""Expand load parameters into the list of monthly source files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.schemas import CLASSES, normalize_periods


def source_manifest(
    spark: SparkSession,
    base: str,
    years: Iterable[int] = (2023,),
    months: Iterable[int] = range(1, 13),
    classes: Iterable[str] = CLASSES,
) -> DataFrame:
    """One row per (class, year, month) with the file's location under ``base``.

    Columns: cab_type, file_year, file_month, location, where location is
    ``base + "/" + "{class}_tripdata_{YYYY}-{MM}.parquet"`` with ``base`` taken
    as given. Repeated parameter values give one row; existence is not
    checked here.
    """
    years = sorted({int(y) for y in years})
    months = sorted({int(m) for m in months})
    classes = sorted(set(classes), key=lambda c: (CLASSES.index(c) if c in CLASSES else 99, c))
    for m in months:
        if not 1 <= m <= 12:
            raise ValueError(f"month out of range: {m}")
    grid = (
        spark.range(1)
        .select(F.explode(F.array(*[F.lit(c) for c in classes])).alias("cab_type"))
        .select("cab_type", F.explode(F.array(*[F.lit(y) for y in years])).alias("file_year"))
        .select("*", F.explode(F.array(*[F.lit(m) for m in months])).alias("file_month"))
    )
    return grid.select(
        "cab_type",
        F.col("file_year").cast("int").alias("file_year"),
        F.col("file_month").cast("int").alias("file_month"),
        F.format_string(
            "%s/%s_tripdata_%04d-%02d.parquet",
            F.lit(base),
            F.col("cab_type"),
            F.col("file_year"),
            F.col("file_month"),
        ).alias("location"),
    )


def period_grid(spark: SparkSession, periods, classes: Iterable[str] = CLASSES) -> DataFrame:
    """The requested (class, period) pairs with their file names."""
    periods = normalize_periods(periods)
    classes = list(classes)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("cab_type"),
                F.lit(y).cast("int").alias("file_year"),
                F.lit(m).cast("int").alias("file_month"),
            )
            for c in classes
            for (y, m) in periods
        ]
    )
    grid = spark.range(1).select(F.inline(rows))
    return grid.withColumn(
        "file_name",
        F.format_string(
            "%s_tripdata_%04d-%02d.parquet", F.col("cab_type"), F.col("file_year"), F.col("file_month")
        ),
    )
