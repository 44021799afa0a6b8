"""Stored tables: versions of Parquet tables behind views in a catalog database.

A table's name is a view over its current version, an external Parquet table.
Nothing that readers see is ever changed in place: a write puts new rows into
a fresh folder, registers a complete new version over it, and then points the
view at that version by one catalog change. A job that stops or loses its
executors before that change leaves the old table whole; after it, the new
one. A write that replaces some partitions registers the folders of all
others as they are, so their files are neither copied nor renamed.

Readers that started on an earlier version finish on it. Earlier versions and
their folders are left for the operator to remove; nothing here deletes data.
Two writers of one table must take turns.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.schemas import MONTH, TableSpec


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for written state.

    ``spark.checkpoint.dir`` when the session sets it, else the SQL warehouse
    folder. On a cluster the warehouse's default, a folder on the driver's own
    disk, is refused: executors could not see it.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.conf.get("spark.sql.warehouse.dir")
        by_default = value.startswith("file:") and value.rstrip("/").endswith("/spark-warehouse")
        if by_default and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir or spark.sql.warehouse.dir to storage that all executors share")
    return value.rstrip("/")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _quote(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """A catalog database whose tables live under one shared root folder."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> "Warehouse":
        """A new, empty warehouse in its own folder under the shared root."""
        tag = uuid.uuid4().hex[:12]
        return cls(spark, f"{shared_root(spark)}/tripline/{label}-{tag}", f"tripline_{label}_{tag}")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def version(self, name: str) -> str:
        """The table that the view ``name`` currently reads."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()
        text = next(r["data_type"] for r in rows if r["col_name"] == "View Text")
        return re.search(rf"`({re.escape(name)}__v\w+)`", text).group(1)

    def _publish(self, name: str, schema: T.StructType, partitions: Sequence[str], location: str,
                 key: Sequence[str] = (), hidden: Sequence[str] = (), kept: Mapping[str, str] | None = None) -> None:
        """Register the data at ``location`` as the table's next version, then switch the view to it.

        ``kept`` adds partitions that lie elsewhere, as partition clause and
        folder. ``hidden`` columns belong to the version but not to the view.
        """
        version = self.qualified(f"{name}__v{uuid.uuid4().hex}")
        parts = f"PARTITIONED BY ({', '.join(f'`{p}`' for p in partitions)})" if partitions else ""
        self.spark.sql(f"CREATE TABLE {version} ({_ddl(schema)}) USING parquet {parts} LOCATION {_quote(location)}")
        if partitions:
            self.spark.sql(f"ALTER TABLE {version} RECOVER PARTITIONS")
        if kept:
            clauses = " ".join(f"PARTITION ({part}) LOCATION {_quote(folder)}" for part, folder in kept.items())
            self.spark.sql(f"ALTER TABLE {version} ADD {clauses}")
        columns = ", ".join(f"`{f.name}`" for f in schema.fields if f.name not in hidden)
        query = f"AS SELECT {columns} FROM {version}"
        if self.exists(name):
            self.spark.sql(f"ALTER VIEW {self.qualified(name)} {query}")
        else:
            props = f"TBLPROPERTIES ('primary_key' = {_quote(','.join(key))})" if key else ""
            self.spark.sql(f"CREATE VIEW {self.qualified(name)} {props} {query}")

    def ensure(self, spec: TableSpec) -> bool:
        """Create the table empty when absent; returns whether it was created."""
        if self.exists(spec.name):
            return False
        self.replace_spec(spec, self.spark.createDataFrame([], spec.schema))
        return True

    def adopt(self, spec: TableSpec, path: str) -> bool:
        """Register existing Parquet data at ``path``, in one folder or file, as the table, when absent.

        The data is read in place and never written to; the first replace
        writes the table's next contents elsewhere.
        """
        if self.exists(spec.name):
            return False
        self._publish(spec.name, spec.schema, (), path, spec.key)
        return True

    def read(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        df = self.spark.table(self.qualified(name))
        return df.select(*columns) if columns else df

    def read_spec(self, spec: TableSpec) -> DataFrame:
        """The table in the column order of its spec (partition columns in place)."""
        return self.read(spec.name, spec.schema.fieldNames())

    def replace(self, name: str, df: DataFrame, partitions: Sequence[str] = (), key: Sequence[str] = (),
                schema: T.StructType | None = None, hidden: Sequence[str] = (),
                only: Sequence[Mapping[str, object]] | None = None) -> int:
        """Write ``df`` in full to a fresh folder, then switch the table to it.

        With ``only``, a list of partition values, just these partitions are
        replaced: ``df`` holds their new rows, a listed partition without rows
        goes, and every other partition stays where it is. Returns the number
        of rows written, counted during the write itself.
        """
        if schema is not None:
            df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields],
                           *[c for c in hidden if c not in schema.fieldNames()])
        kept = {}
        if only is not None and self.exists(name):
            replaced = {tuple(str(v[p]) for p in partitions) for v in only}
            old = self.qualified(self.version(name))
            for values in self.partitions(name):
                if tuple(values[p] for p in partitions) not in replaced:
                    part = ", ".join(f"`{k}` = {_quote(v)}" for k, v in values.items())
                    kept[part] = self._folder(old, part)
        location = f"{self.root}/{name}/v-{uuid.uuid4().hex}"
        if partitions:
            df = df.hint("rebalance", *partitions)
        written = Observation(f"write_{name}")
        df = df.observe(written, F.count(F.lit(1)).alias("rows"))
        writer = df.write.format("parquet").mode("errorifexists")
        if partitions:
            writer = writer.partitionBy(*partitions)
        writer.save(location)
        self._publish(name, df.schema, partitions, location, key, hidden, kept)
        return int(written.get["rows"])

    def replace_spec(self, spec: TableSpec, df: DataFrame, only: Sequence[Mapping[str, object]] | None = None) -> int:
        """``replace`` with the layout of ``spec``; a table kept by month gets its month from its date column."""
        if not spec.month_of:
            return self.replace(spec.name, df, spec.partitions, spec.key, spec.schema, only=only)
        dated = df.withColumn(MONTH, F.trunc(spec.month_of, "month"))
        return self.replace(spec.name, dated, (MONTH,), spec.key, spec.schema, hidden=(MONTH,), only=only)

    def partition_columns(self, name: str) -> list[str]:
        """Columns by which the current version is partitioned."""
        return [c.name for c in self.spark.catalog.listColumns(self.qualified(self.version(name))) if c.isPartition]

    def partitions(self, name: str) -> list[dict[str, str]]:
        """Partition values of a partitioned table, from the catalog (no data is read)."""
        out = []
        for row in self.spark.sql(f"SHOW PARTITIONS {self.qualified(self.version(name))}").collect():
            out.append({unquote(k): unquote(v) for k, v in (p.split("=", 1) for p in row[0].split("/"))})
        return out

    def _folder(self, version: str, part: str) -> str:
        """The folder of one partition of a version."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {version} PARTITION ({part})").collect()
        return next(r["data_type"] for r in rows if r["col_name"] == "Location")
