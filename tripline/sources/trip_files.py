"""Read monthly trip files of the three vehicle classes into the all-text raw layout.

Each source path is read under its own physical schema and every value is cast
to text before the union, so a column that is long in one file and double in
another, or whose name differs only in letter case, still loads. Reading and
projecting is shuffle-free; the only aggregation is a per-file row count, which
is tiny after map-side combining.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.schemas import CLASSES, LINEAGE_COLUMNS, normalize_periods, source_file_name

FILE_PERIOD = r"_tripdata_(\d{4})-(\d{2})\.parquet$"


def _file_year(src):
    """Year of a requested file's name (``..._YYYY-MM.parquet``), read by position."""
    return F.substring(src, -15, 4).try_cast("int")


def _file_month(src):
    """Month of a requested file's name, read by position."""
    return F.substring(src, -10, 2).try_cast("int")


class ColumnCollisionError(ValueError):
    """Two source columns of one table map to the same raw column."""


class NoSourceFilesError(RuntimeError):
    """None of the requested monthly files has rows."""


def normalize_name(name: str) -> str:
    """Lower-case a source column name and turn spaces into underscores."""
    return name.lower().replace(" ", "_")


def column_mapping(frames: Mapping[str, DataFrame]) -> list[tuple[str, str, str, bool]]:
    """(table, source column, raw column, collides) for every column of every frame."""
    rows = []
    for table, df in frames.items():
        names = df.columns
        normalized = [normalize_name(n) for n in names]
        for src, dst in zip(names, normalized):
            rows.append((table, src, dst, normalized.count(dst) > 1))
    return rows


def check_collisions(frames: Mapping[str, DataFrame]) -> None:
    """Raise when two columns of one source normalize to the same name."""
    bad = [(t, s, d) for t, s, d, c in column_mapping(frames) if c]
    if bad:
        raise ColumnCollisionError(f"column names collide after normalizing: {bad}")


def read_class_sources(
    spark: SparkSession, sources: Mapping[str, str | Sequence[str]]
) -> dict[str, list[DataFrame]]:
    """Read every source path of every class; fails if a path cannot be opened.

    See ``read_available_sources`` for the grouping of files into scans.
    """
    frames, unreadable = read_available_sources(spark, sources)
    if unreadable:
        raise FileNotFoundError(f"cannot open source files: {unreadable}")
    return frames


def read_available_sources(
    spark: SparkSession, sources: Mapping[str, str | Sequence[str]]
) -> tuple[dict[str, list[DataFrame]], list[str]]:
    """Read the sources of each class in as few scans as their schemas allow.

    All files of a class are first read as one scan with schema merging, for
    which Spark reads the footers in parallel; files that only add or lack
    columns share that scan. Where files don't go together, because a column
    changed its type at some time or one can't be opened, they are halved and
    tried again, so that one change among a thousand monthly files takes some
    twenty such reads instead of a thousand single ones. Halves with the same
    schema are joined again. Missing and unopenable paths are returned.
    Columns whose names collide always fail the load.

    Only the open is guarded: a file whose footer reads but whose data pages
    are damaged still fails the job that reads it.
    """
    out: dict[str, list[DataFrame]] = {}
    unreadable: list[str] = []
    for cab_type, paths in sources.items():
        scans = _scans(spark, [paths] if isinstance(paths, str) else list(paths))
        unreadable += [p for paths, frame in scans if frame is None for p in paths]
        opened = [scan for scan in scans if scan[1] is not None]
        if len(scans) > len(opened) > 1 and (frame := _merged(spark, [p for paths, _ in opened for p in paths])):
            opened = [([], frame)]  # only files that can't be opened stood in the way
        by_schema: dict[str, list[tuple[list[str], DataFrame]]] = {}
        for scan in opened:
            by_schema.setdefault(scan[1].schema.json(), []).append(scan)
        for alike in by_schema.values():
            frame = alike[0][1] if len(alike) == 1 else _merged(spark, [p for paths, _ in alike for p in paths])
            check_collisions({cab_type: frame})
            out.setdefault(cab_type, []).append(frame)
    return out, unreadable


def _scans(spark: SparkSession, paths: list[str]) -> list[tuple[list[str], DataFrame | None]]:
    """The paths in order, in stretches that can each be read as one scan; None stands for one that can't be opened."""
    merged = _merged(spark, paths) if paths else None
    if merged is not None or not paths:
        return [(paths, merged)] if paths else []
    if len(paths) == 1:
        files = _files(spark, paths[0])
        if len(files) < 2:
            return [(paths, None)]
        paths = files
    half = len(paths) // 2
    return _scans(spark, paths[:half]) + _scans(spark, paths[half:])


def _merged(spark: SparkSession, paths: Sequence[str]) -> DataFrame | None:
    """All files of the paths as one scan, or None if they do not go together."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(*paths)
    except Exception as error:
        _refuse_collision(error)
        return None


def _files(spark: SparkSession, path: str) -> list[str]:
    """The files of a folder whose schemas don't go together; none if it can't be opened."""
    try:
        return sorted(spark.read.parquet(path).inputFiles())
    except Exception as error:
        _refuse_collision(error)
        return []


def _refuse_collision(error: Exception) -> None:
    """Spark does not open files with columns whose names differ only in case; that must not pass as absence."""
    if "COLUMN_ALREADY_EXISTS" in str(error):
        raise ColumnCollisionError(f"column names collide after normalizing: {error}") from error


# A monthly file's name, found in a path whose file or folder carries it.
FILE_NAME_IN_PATH = r"([a-z]+_tripdata_\d{4}-\d{2}\.parquet)"


def _with_source_file(df: DataFrame) -> DataFrame:
    """Ensure a ``source_file`` column: the stored one, else the monthly file name
    found in each row's file path (the file itself or a folder named after it)."""
    if any(normalize_name(c) == "source_file" for c in df.columns):
        return df
    return df.withColumn("source_file", F.regexp_extract(F.col("_metadata.file_path"), FILE_NAME_IN_PATH, 1))


def _source_file_col(df: DataFrame) -> str:
    return next(c for c in df.columns if normalize_name(c) == "source_file")


def raw_layout(frames: Mapping[str, Iterable[DataFrame]]) -> list[str]:
    """Raw column names: normalized source names in first-seen order, then lineage."""
    seen: dict[str, None] = {}
    for cab_type in _ordered(frames):
        for df in frames[cab_type]:
            for c in _with_source_file(df).columns:
                n = normalize_name(c)
                if n not in LINEAGE_COLUMNS:
                    seen.setdefault(n, None)
    return list(seen) + list(LINEAGE_COLUMNS)


def _ordered(frames: Mapping[str, object]) -> list[str]:
    return sorted(frames, key=lambda c: (CLASSES.index(c) if c in CLASSES else len(CLASSES), c))


def _requested_files(cab_type: str, periods) -> list[str]:
    return [source_file_name(cab_type, y, m) for y, m in periods]


def stringify(df: DataFrame, layout: Sequence[str], cab_type: str) -> DataFrame:
    """Project one class's rows onto the raw layout, every value as text.

    The rows must already be restricted to requested file names, whose fixed
    shape lets the period be read by position.
    """
    by_norm = {normalize_name(c): c for c in df.columns}
    src = F.col(_source_file_col(df))
    cols = []
    for name in layout:
        if name == "cab_type":
            cols.append(F.lit(cab_type).alias(name))
        elif name == "file_year":
            cols.append(_file_year(src).alias(name))
        elif name == "file_month":
            cols.append(_file_month(src).alias(name))
        elif name in by_norm:
            cols.append(F.col(f"`{by_norm[name]}`").cast("string").alias(name))
        else:
            cols.append(F.lit(None).cast("string").alias(name))
    return df.select(*cols)


def stringify_columns(df: DataFrame) -> DataFrame:
    """Every column cast to text under its normalized name; NULL stays NULL."""
    return df.select(*[F.col(f"`{c}`").cast("string").alias(normalize_name(c)) for c in df.columns])


def tag_lineage(df: DataFrame, cab_type: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """Add cab_type and the file period, given or read from the ``source_file`` name."""
    src = F.col(_source_file_col(df)) if year is None or month is None else None
    return df.withColumns(
        {
            "cab_type": F.lit(cab_type),
            "file_year": F.lit(year).cast("int") if src is None else _file_year(src),
            "file_month": F.lit(month).cast("int") if src is None else _file_month(src),
        }
    )


def union_evolving_schemas(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name; a column a frame lacks is NULL in its rows."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def build_raw(frames: Mapping[str, Sequence[DataFrame]], periods=None) -> DataFrame:
    """All-text raw rows of the requested periods, one row per source row.

    Rows are selected by ``source_file`` before any cast, so the file filter is
    pushed into the Parquet scan.
    """
    periods = normalize_periods(periods)
    frames = {k: [_with_source_file(d) for d in v] for k, v in frames.items()}
    check_collisions({f"{k}[{i}]": d for k, v in frames.items() for i, d in enumerate(v)})
    layout = raw_layout(frames)
    parts = []
    for cab_type in _ordered(frames):
        names = _requested_files(cab_type, periods)
        for df in frames[cab_type]:
            picked = df.filter(F.col(_source_file_col(df)).isin(names))
            parts.append(stringify(picked, layout, cab_type))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_frames(frames: Mapping[str, Sequence[DataFrame]], periods=None) -> dict[str, DataFrame]:
    """Raw rows of the requested periods per class, keeping source column types.

    Names are normalized and lineage columns added as in ``build_raw``, but a
    column keeps its stored type when every file of the class agrees on it;
    only a column whose type drifts between files becomes text. The
    conforming step treats a typed value exactly as its text form, so these
    frames clean to the same trips as the all-text raw table, without the
    cost of rendering and re-parsing every value.
    """
    periods = normalize_periods(periods)
    frames = {k: [_with_source_file(d) for d in v] for k, v in frames.items()}
    check_collisions({f"{k}[{i}]": d for k, v in frames.items() for i, d in enumerate(v)})
    out = {}
    for cab_type in _ordered(frames):
        names = _requested_files(cab_type, periods)
        kinds: dict[str, set] = {}
        for df in frames[cab_type]:
            for f in df.schema.fields:
                kinds.setdefault(normalize_name(f.name), set()).add(f.dataType.simpleString())
        parts = []
        for df in frames[cab_type]:
            src = F.col(_source_file_col(df))
            cols = []
            for f in df.schema.fields:
                n = normalize_name(f.name)
                if n in LINEAGE_COLUMNS:
                    continue
                c = F.col(f"`{f.name}`")
                cols.append((c if len(kinds[n]) == 1 else c.cast("string")).alias(n))
            cols += [
                F.lit(cab_type).alias("cab_type"),
                _file_year(src).alias("file_year"),
                _file_month(src).alias("file_month"),
            ]
            parts.append(df.filter(src.isin(names)).select(*cols))
        out[cab_type] = union_evolving_schemas(parts)
    return out


def file_row_counts(frames: Mapping[str, Sequence[DataFrame]], periods=None) -> DataFrame:
    """Rows per requested file that has rows: cab_type, file_year, file_month, row_count."""
    periods = normalize_periods(periods)
    parts = []
    for cab_type in _ordered(frames):
        names = _requested_files(cab_type, periods)
        for df in frames[cab_type]:
            df = _with_source_file(df)
            src = F.col(_source_file_col(df))
            parts.append(
                df.filter(src.isin(names))
                .groupBy(src.alias("source_file"))
                .agg(F.count(F.lit(1)).alias("row_count"))
                .select(
                    F.lit(cab_type).alias("cab_type"),
                    F.regexp_extract("source_file", FILE_PERIOD, 1).try_cast("int").alias("file_year"),
                    F.regexp_extract("source_file", FILE_PERIOD, 2).try_cast("int").alias("file_month"),
                    "row_count",
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("cab_type", "file_year", "file_month").agg(F.sum("row_count").alias("row_count"))


def skipped_files(
    spark: SparkSession, frames: Mapping[str, Sequence[DataFrame]], periods=None
) -> DataFrame:
    """Requested (class, period) pairs whose file has no rows.

    Columns: cab_type, file_year, file_month, file_name. The present side is
    bounded by the number of requested files, so it is broadcast.
    """
    from tripline.sources.manifest import period_grid

    periods = normalize_periods(periods)
    grid = period_grid(spark, periods, _ordered(frames))
    present = file_row_counts(frames, periods).select("cab_type", "file_year", "file_month")
    return grid.join(F.broadcast(present), ["cab_type", "file_year", "file_month"], "left_anti")
