"""Whitening of embeddings with covariances found from variances alone."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.llm.batches import settle
from tidepool.session import ship_package

_LIMB_BITS = 21
_ROWS_AT_ONCE = 2_048


@dataclass(frozen=True)
class Whitening:
    """What ``learn_whitening`` found: ``n`` vectors fitted, their sums by dimension, and components by falling variance."""

    scale: int
    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def exact_square_sums(values: np.ndarray) -> list[int]:
    """The sum of squares of each column of 64-bit integers, exact at any size.

    Each number is cut into three parts of 21 bits, so that no sum of products leaves 64 bits.
    """
    mask = (1 << _LIMB_BITS) - 1
    parts = [values & mask, values >> _LIMB_BITS & mask, values >> 2 * _LIMB_BITS]
    totals = [0] * values.shape[1]
    for i, a in enumerate(parts):
        for j in range(i, len(parts)):
            products = np.einsum("ij,ij->j", a, parts[j]).tolist()
            totals = [total + ((product << (i != j)) << _LIMB_BITS * (i + j)) for total, product in zip(totals, products, strict=True)]
    return totals


def quantise(points: DataFrame, scale: int, vector_col: str) -> DataFrame:
    """Rows with a usable vector, and its entries as whole numbers of 1/``scale`` in ``x``."""
    entry_fits = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = points.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & entry_fits)
    return usable.withColumn("x", F.transform(vector_col, lambda c: F.floor(c.cast("double") * scale).cast("bigint")))


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS_AT_ONCE):
            part = batch.slice(at, _ROWS_AT_ONCE)
            yield part, part.column(part.num_columns - 1).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _summed(vectors: DataFrame, width: int, measure: Callable[[np.ndarray], list[int]]) -> list[int]:
    """``measure`` of all rows of ``x`` together: lists of whole numbers, added up by place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: list[int] = []
        for _, x in _matrices(batches, width):
            found = measure(x)
            totals = [a + b for a, b in zip(totals, found, strict=True)] if totals else found
        yield pa.RecordBatch.from_arrays([pa.array(range(len(totals)), pa.int32()), pa.array(map(Decimal, totals), pa.decimal128(38, 0))], names=["place", "total"])

    found = vectors.select("x").mapInArrow(run, "place int, total decimal(38,0)").groupBy("place").agg(F.sum("total").alias("total"))
    return [int(row.total) for row in found.orderBy("place").collect()]


def _polarised_squares(n: int, sums: np.ndarray) -> Callable[[np.ndarray], list[int]]:
    """Sums of squares of every centred dimension, then of every sum of two dimensions."""

    def measure(x: np.ndarray) -> list[int]:
        centred = x * n - sums
        found = exact_square_sums(centred)
        for i in range(x.shape[1] - 1):
            found += exact_square_sums(centred[:, i + 1 :] + centred[:, i : i + 1])
        return found

    return measure


def learn_whitening(points: DataFrame, components: int = 4, scale: int = 256, vector_col: str = "embedding") -> tuple[Whitening, DataFrame]:
    """The main components of the different vectors of ``points``, and those vectors (``x``).

    Entries count as whole numbers of 1/``scale``, and a vector that occurs often counts once.  The
    sum of squares is taken, exactly, of each centred dimension and of each sum of two dimensions:
    the variance of a sum less the variances of its parts is twice their covariance.  Only these
    sums, one for each pair of dimensions, reach the driver, where the matrix is decomposed.

    Vectors must have one length; of several, the most frequent one counts (the longer at a tie).
    Null and empty vectors and those with null or non-finite entries take no part.  The number of
    vectors times the largest entry in units of 1/``scale`` must stay under 2**61.
    """
    ship_package(points.sparkSession)
    usable = quantise(points, scale, vector_col).select("x")
    widths = usable.groupBy(F.size("x").alias("width")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    width = widths.width if widths else 0
    fitted = settle(usable.where(F.size("x") == width).distinct())
    n, *sums = _summed(fitted, width, lambda x: [len(x), *map(int, x.sum(axis=0))]) or [0]
    covariance = np.zeros((width, width))
    if n:
        squares = iter(_summed(fitted, width, _polarised_squares(n, np.array(sums))))
        own = [next(squares) for _ in range(width)]
        for i in range(width):
            covariance[i, i] = own[i] / n**3
            for j in range(i + 1, width):
                covariance[i, j] = covariance[j, i] = (next(squares) - own[i] - own[j]) / (2 * n**3)
    variances, vectors = np.linalg.eigh(covariance)
    variances, vectors = variances[::-1][:components], vectors.T[::-1][:components]
    total = np.trace(covariance)
    return Whitening(scale, n, tuple(sums), vectors, variances, variances / total if total else np.zeros(len(variances))), fitted


def _whitened(model: Whitening, x: np.ndarray) -> np.ndarray:
    """Coordinates with unit variance; NaN for components along which the fitted vectors do not differ."""
    least = len(model.sums) * np.finfo(float).eps * max(model.variances, default=0)
    spread = np.sqrt(np.where(model.variances > least, model.variances, np.nan))
    return (x - np.array(model.sums) / max(1, model.n)) @ model.components.T / spread


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with ``deviation`` and ``whitened`` instead of ``x``, the last column.

    ``deviation`` is the exact squared distance from the mean, times the square of the number of
    fitted vectors.  ``whitened`` has an entry for each component, null where the fitted vectors do
    not differ.  Vectors of another length than the fitted ones are left out.
    """
    *kept, _ = vectors.schema.fields
    names = [field.name for field in kept] + ["deviation", "whitened"]
    width = len(model.sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _matrices(batches, width):
            deviation = exact_square_sums((x * model.n - np.array(model.sums)).T)
            found = _whitened(model, x)
            entries = pa.array(found.ravel(), from_pandas=True)
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * found.shape[1], entries)
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(map(Decimal, deviation), pa.decimal128(38, 0)), lists], names=names)

    schema = StructType([*kept, *StructType.fromDDL("deviation decimal(38,0), whitened array<double>").fields])
    return vectors.where(F.size("x") == width).mapInArrow(run, schema)


def identity_error(fitted: DataFrame, model: Whitening) -> float:
    """The largest difference between the covariance of the whitened fitted vectors and the identity."""
    places = [i for i, value in enumerate(_whitened(model, np.zeros((1, len(model.sums))))[0]) if not np.isnan(value)]
    if not places:
        return 0.0
    made = whiten(fitted, model)
    pairs = [(i, j) for i in places for j in places if i <= j]
    found = made.agg(*(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]).alias(f"c{i}_{j}") for i, j in pairs)).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs, strict=True))
