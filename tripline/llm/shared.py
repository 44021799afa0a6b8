"""Helpers that several text operators use."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space between words: space and the control characters tab to carriage return.
SPACE = r"[\x20\x09-\x0D]+"
#: A word: a longest run of anything else.
WORD = r"[^\x20\x09-\x0D]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """`text` with A to Z in lower case and every other character as it was."""
    return F.translate(text, _UPPER, _UPPER.lower())


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def shared_folder(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`, which the driver and all executors can read.

    Only where that is unset on a single machine is it a temporary one.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = context.getConf().get("spark.checkpoint.dir")
        if not folder and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to storage that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def cut(df: DataFrame) -> DataFrame:
    """`df`, computed once and kept in the shared folder."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """`df`, computed once and kept as a Parquet table in the shared folder: for wide rows of which later steps read parts."""
    folder = f"{shared_folder(df.sparkSession)}/table-{uuid.uuid4()}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def small_side(df: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """`df` with a hint to broadcast it if it is counted to have at most `most_rows` rows."""
    return F.broadcast(df) if df.count() <= most_rows else df


def bucket_of(key: Column, modulus: int) -> Column:
    """The remainder of the CRC-32 of the key's decimal text, a fixed random draw."""
    return F.crc32(key.cast("string").cast("binary")) % modulus


def map_text(
    docs: DataFrame, make: Callable[[list[bytes]], list | pa.Array], kind: str, keep: list[str], text: str = "text"
) -> DataFrame:
    """`keep` and a column `out` of type `kind`, made from each batch of UTF-8 texts (NULL: empty)."""
    rows = docs.select(*keep, F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("_text"))
    schema = rows.drop("_text").withColumn("out", F.lit(None).cast(kind)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_type

        arrow = to_arrow_type(schema["out"].dataType)
        for batch in batches:
            texts = batch.column(len(keep)).to_pylist()
            out = make(texts)
            out = out.cast(arrow) if isinstance(out, pa.Array) else pa.array(out, type=arrow)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], out], names=[*keep, "out"])

    return rows.mapInArrow(run, schema)


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of equal values in sorted `keys`."""
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, int)
    return starts, np.append(starts[1:], len(keys)) if len(keys) else starts


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table `name` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
