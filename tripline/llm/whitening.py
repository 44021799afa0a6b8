"""Whitening of embeddings by leading eigenvectors, each isolated by slicing the spectrum."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: An entry c is worked on as the whole number floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 64, 1_000_000
_PIVOT = (1 + 17**0.5) / 8  # below this share of the largest entry, a pivot of two rows is more stable
_MOST = 1 << 62


class Axes(NamedTuple):
    """What whitening needs: count and sums of the vectors, eigenvalues, eigenvectors as columns, and shares of the variance."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed `shift`.

    By Sylvester's law these are as many as the positive pivots of the
    LDL' factors of the matrix less `shift` on its diagonal. A pivot is the
    largest diagonal entry or, where that is small, a block of two rows,
    which then has one eigenvalue of each sign.
    """
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        size, diagonal = np.abs(rest), np.abs(rest.diagonal())
        one, (a, b) = int(diagonal.argmax()), np.unravel_index(size.argmax(), size.shape)
        if not size[a, b]:
            break
        pivot = [one] if diagonal[one] >= _PIVOT * size[a, b] else [a, b]
        above += len(pivot) == 2 or rest[one, one] > 0
        stay = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(stay, pivot)]
        rest = rest[np.ix_(stay, stay)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
    return above


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest `count` eigenvalues, falling, and their unit eigenvectors as columns, of a covariance matrix.

    Counts of eigenvalues above chosen shifts narrow an interval until it
    holds the k-th alone; Rayleigh quotient iteration then converges to it
    from within. A result counts as the k-th only if the counts just below
    and just above it say so. Equal eigenvalues can't be told apart by
    counts: their vectors are made orthogonal to one another instead.
    Eigenvalues that rounding can't tell from zero are left out.
    """
    size, norm = len(matrix), float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    close, draw = 64 * size * np.finfo(float).eps * norm, np.random.default_rng(0)
    counts = {2 * norm: 0, -norm: size}
    values, vectors = [], np.zeros((size, 0))

    def above(shift: float) -> int:
        if shift not in counts:
            counts[shift] = eigenvalues_above(matrix, shift)
        return counts[shift]

    while len(values) < min(count, size) and norm:
        k = len(values) + 1
        low = max(s for s, n in counts.items() if n >= k)
        high = min(s for s, n in counts.items() if n < k)
        while True:
            alone, near = above(low) - above(high) == 1, high - low <= close
            if alone or near:
                value, vector = _refine(matrix, (low + high) / 2, vectors, draw, fixed=not alone)
                if near or low <= value <= high and above(value + close) < k <= above(value - close):
                    break
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle) >= k else (low, middle)
        if value <= close:
            break
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def _refine(
    matrix: np.ndarray, shift: float, found: np.ndarray, draw: np.random.Generator, fixed: bool
) -> tuple[float, np.ndarray]:
    """Eigenvalue and vector near `shift`, orthogonal to `found`: two steps of inverse iteration, then Rayleigh quotients.

    With `fixed`, for an interval too narrow to slice, the shift stays as it is.
    """
    size = len(matrix)
    tiny = np.finfo(float).eps * np.abs(matrix).max()
    vector, last = draw.standard_normal(size), np.inf
    for step in range(12):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(size), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (shift + tiny) * np.eye(size), vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found @ (found.T @ vector)
        vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        missed = float(np.linalg.norm(matrix @ vector - value * vector))
        if missed <= tiny or step > 3 and missed >= last / 2:
            break
        last = missed
        if step and not fixed:
            shift = value
    return value, vector


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """(vec_id, x): the rows of `vectors` whose vector can be whitened, with entries as whole numbers.

    Left out are NULL and empty vectors, those that hold NULL, NaN or
    infinite entries or one too large for a whole number, and those of
    another length than most.
    """
    whole: Callable[[Column], Column] = lambda c: F.floor(c.cast("double") * SCALE).try_cast("bigint") + OFFSET
    fits: Callable[[Column], Column] = lambda c: F.coalesce(F.abs(c.cast("double")) < float(1 << 40), F.lit(False))
    good = vectors.where(F.coalesce(F.forall(column, fits), F.lit(False)) & (F.size(column) > 0))
    lengths = good.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths.length if lengths else 0
    return good.where(F.size(column) == length).select("vec_id", F.transform(column, whole).alias("x"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column(batch.schema.get_field_index("x"))
    return column.flatten().to_numpy().reshape(len(column), -1)


def _total(x: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of part(rows) over all rows of `x`: added up in each task, then place by place over all tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                here = part(_matrix(batch)).ravel()
                total = here if total is None else total + here
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], names=["part"])

    parts = x.select("x").mapInArrow(run, f"part array<{kind}>")
    summed = parts.select(F.posexplode("part")).groupBy("pos").agg(F.sum("col").alias("total"))
    return np.array([total for _, total in sorted(summed.collect())])


def fit(x: DataFrame, count: int = 32) -> Axes | None:
    """The leading axes of all vectors of `x` (x), or None if it has no row.

    Only sums reach the driver: one number per dimension, then one per pair
    of dimensions. Vectors are centred before they are multiplied.
    """
    sums = _total(x, lambda rows: np.append(rows.sum(axis=0), len(rows)), "bigint")
    if not len(sums):
        return None
    n, sums = int(sums[-1]), sums[:-1]
    mean = sums / n

    def products(rows: np.ndarray) -> np.ndarray:
        centred = rows - mean
        return centred.T @ centred

    covariance = _total(x, products, "double").reshape(len(sums), -1) / n
    covariance = (covariance + covariance.T) / 2
    values, vectors = leading_eigenpairs(covariance, count)
    scaled = vectors / np.sqrt(values)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(values))).max(initial=0.0)
    return Axes(n, sums, values, vectors, values / max(np.trace(covariance), np.finfo(float).tiny), float(error))


def _deviations(rows: np.ndarray, axes: Axes) -> list[int | None]:
    """The exact sum of (n * x - sum) squared of every row; None where it exceeds a long."""
    off = rows * axes.n - axes.sums
    exact = (off * off).sum(axis=1).tolist()
    for row in np.flatnonzero((off.astype(float) ** 2).sum(axis=1) >= _MOST):
        total = sum(v * v for v in off[row].tolist())
        exact[row] = total if total < 2 * _MOST else None
    return exact


def whiten(vectors: DataFrame, count: int = 32, column: str = "embedding") -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for `vectors` (vec_id, `column`).

    One row per usable vector and component, numbered from 1 by falling
    variance, up to `count`. `whitened` is the centred vector along the
    component, over its standard deviation. `explained` is the component's
    share of the variance, `deviation` the vector's exact squared distance
    from the mean times n squared. Directions without variance are left out,
    so that one vector alone, copies of one vector and an empty table give
    no rows. Repeated rows count each time.
    """
    x = usable(vectors, column)
    axes = fit(x, count)
    schema = x.select(
        "vec_id", *(F.lit(None).cast(kind).alias(name) for name, kind in (
            ("component", "int"), ("n", "bigint"), ("deviation", "bigint"), ("whitened", "double"),
            ("explained", "double"), ("identity_error", "double"),
        ))
    ).schema
    if axes is None or not len(axes.values):
        return vectors.sparkSession.createDataFrame([], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, mean, scaled = len(axes.values), axes.sums / axes.n, axes.vectors / np.sqrt(axes.values)
        for batch in batches:
            rows, m = _matrix(batch), len(batch)
            each = np.repeat(np.arange(m), k)
            columns = [
                batch.column(0).take(pa.array(each)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)),
                pa.array(np.full(m * k, axes.n)),
                pa.array(_deviations(rows, axes), pa.int64()).take(pa.array(each)),
                pa.array(((rows - mean) @ scaled).ravel()),
                pa.array(np.tile(axes.explained, m)),
                pa.array(np.full(m * k, axes.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return x.mapInArrow(run, schema)
