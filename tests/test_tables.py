"""Stored tables stay whole when a write stops between any two steps, and keep the files of untouched partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.plans.tables import Warehouse


class Stopped(Exception):
    """Stands for a job that dies."""


class StoppingSession:
    """A session that dies before its catalog statement number ``after``."""

    def __init__(self, spark, after):
        self._spark, self._left = spark, after

    def __getattr__(self, name):
        return getattr(self._spark, name)

    def sql(self, text):
        if not self._left:
            raise Stopped
        self._left -= 1
        return self._spark.sql(text)


def rows(wh):
    return sorted(tuple(r) for r in wh.read("t").collect())


def files(wh, part):
    return set(wh.read("t").where(F.col("part") == part).inputFiles())


@pytest.mark.parametrize("only", [None, [{"part": 2}, {"part": 3}]])
def test_a_stop_between_any_two_steps_leaves_the_old_or_the_new_table(spark, only):
    wh = Warehouse.fresh(spark, "stops")
    old = spark.range(20).select(F.col("id"), (F.col("id") % 3).cast("int").alias("part"))
    new = spark.range(100, 110).select(F.col("id"), F.lit(2).alias("part"))
    wh.replace("t", old, ["part"])
    before, kept = rows(wh), files(wh, 0)
    after = sorted([r for r in before if only and r[1] != 2] + [(i, 2) for i in range(100, 110)])
    steps = 0
    while True:
        wh.spark = StoppingSession(spark, steps)
        try:
            wh.replace("t", new, ["part"], only=only)
            break
        except Stopped:
            wh.spark = spark
            assert rows(wh) == before
            steps += 1
        finally:
            wh.spark = spark
    assert steps >= 3 and rows(wh) == after
    assert not only or files(wh, 0) == kept


def test_a_listed_partition_without_new_rows_goes(spark):
    wh = Warehouse.fresh(spark, "empties")
    wh.replace("t", spark.createDataFrame([(1, "a b'c"), (2, "x"), (3, "y=z/1")], "id int, part string"), ["part"])
    wh.replace("t", spark.createDataFrame([(4, "new")], "id int, part string"), ["part"], only=[{"part": "x"}, {"part": "new"}])
    assert rows(wh) == [(1, "a b'c"), (3, "y=z/1"), (4, "new")]
    assert sorted(p["part"] for p in wh.partitions("t")) == ["a b'c", "new", "y=z/1"]


def test_a_table_can_be_replaced_from_itself_and_readers_keep_their_version(spark):
    wh = Warehouse.fresh(spark, "itself")
    wh.replace("t", spark.range(5).toDF("id"), key=["id"])
    reader = wh.read("t")
    assert wh.replace("t", wh.read("t").where("id > 2"), key=["id"]) == 2
    assert (reader.count(), wh.read("t").count()) == (5, 2)
    assert reader.schema == T.StructType([T.StructField("id", T.LongType())])
