"""Whitening of embeddings: projections on the main axes of their covariance, each with variance one."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.llm.tables import read_table, releasing

# Entries are counted in steps of 1/1024 and moved to positive numbers, so sums over any number of rows are exact.
SCALE, SHIFT = 1024, 100_000
# Beyond this magnitude, products of entries would no longer be summed exactly.
LARGEST = 1 << 24
COMPONENTS = 8
# Corrections below this size leave an error of about its square.
SETTLED = 1e-13
MOST_STEPS = 30


def usable_vectors(embeddings: DataFrame, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(vec_id, vector) of the rows whose vector is not null and holds finite numbers only."""
    rows = embeddings.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector).alias("vector"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where((F.size("vector") > 0) & ~odd)


def _steps(batch: pa.RecordBatch, size: int) -> np.ndarray:
    """The batch's vectors in whole steps, a row each."""
    values = np.floor(SCALE * batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if len(values) and np.abs(values).max() > LARGEST:
        raise OverflowError(f"an embedding has an entry beyond {LARGEST // SCALE}")
    return values.astype(np.int64).reshape(-1, size) + SHIFT


def _summed(vectors: DataFrame, size: int, values) -> np.ndarray:
    """``values`` of each batch of vectors, an array of whole numbers, summed over all rows.

    Every task sends its own sums, a number for each cell, whatever it has read.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = total + values(_steps(batch, size))
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["cell", "value"])

    cells = vectors.mapInArrow(releasing(partial), "cell long, value long").groupBy("cell").agg(F.sum("value").alias("value"))
    table = cells.orderBy("cell").toPandas()
    return table["value"].to_numpy(np.int64)


def refined_axes(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric ``matrix`` to double precision.

    Eigenvectors in single precision are corrected by matrix products in
    extended precision (Ogita and Aishima), which doubles their correct digits at each step.
    Eigenvalues too close to be told apart at a step form a cluster,
    whose vectors are first separated by solving the small problem that they
    span, shifted by the cluster's mean so that its differences keep their digits.
    """
    size = np.abs(matrix).max() or 1.0
    a = matrix.astype(np.longdouble) / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(MOST_STEPS):
        x = _separated(a, x)
        lengths, product = _products(a, x)
        values = np.diag(product) / (1 - np.diag(lengths))
        gaps = values[None, :] - values[:, None]
        close = np.abs(gaps) <= _resolution(a, product, values, lengths)
        change = np.where(close, lengths / 2, (product + values[None, :] * lengths) / np.where(close, 1, gaps))
        x = x + x @ change
        if np.abs(change).max() < SETTLED:
            break
    # Rounding, over the small gaps of a cluster, may have left its vectors slightly oblique.
    x = x + x @ _products(a, x)[0] / 2
    values = (x * (a @ x)).sum(axis=0)
    falling = np.argsort(-values, kind="stable")
    return (values[falling] * size).astype(np.float64), x[:, falling].astype(np.float64)


def _products(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far ``x`` is from orthonormal, and ``a`` seen from its vectors, both exactly symmetric."""
    lengths, product = np.eye(len(a)) - x.T @ x, x.T @ a @ x
    return (lengths + lengths.T) / 2, (product + product.T) / 2


def _resolution(a: np.ndarray, product: np.ndarray, values: np.ndarray, lengths: np.ndarray) -> float:
    """The difference up to which eigenvalues cannot be told apart with the present vectors."""
    off = np.sqrt(((product - np.diag(values)) ** 2).sum())
    return 2 * (off + np.sqrt((a * a).sum()) * np.sqrt((lengths ** 2).sum()))


def _separated(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """``x`` with the vectors of each cluster of close eigenvalues turned to the axes of the cluster."""
    lengths, product = _products(a, x)
    values = np.diag(product) / (1 - np.diag(lengths))
    order = np.argsort(values)
    breaks = np.flatnonzero(np.diff(values[order]) > _resolution(a, product, values, lengths)) + 1
    x = x.copy()
    for cluster in np.split(order, breaks):
        if len(cluster) > 1:
            own = x[:, cluster]
            shifted = own.T @ (a @ own - values[cluster].mean() * own)
            spread = np.abs(shifted).max() or 1
            turn = np.linalg.eigh(((shifted + shifted.T) / (2 * spread)).astype(np.float64))[1]
            x[:, cluster] = own @ turn
    return x


@dataclass
class Whitening:
    """What whitening needs to know of all vectors: a few numbers for each pair of dimensions at most."""
    n: int
    sums: np.ndarray  # by dimension, of entries in steps
    axes: np.ndarray  # by dimension and component, unit vectors
    variances: np.ndarray  # of the components, falling
    explained: np.ndarray  # share of the whole variance
    identity_error: float  # largest entry of the whitened vectors' covariance, less the identity


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The covariance of all ``vectors`` and its main axes; None without any vectors.

    Entries are centred by a whole number before they are multiplied, so all sums
    are exact and do not depend on how rows are split.  Axes without
    variance, as of constant or few vectors, are left out.
    """
    size = vectors.agg(F.max(F.size("vector"))).first()[0]
    if not size:
        return None
    same = vectors.where(F.size("vector") == size)
    found = _summed(same, size, lambda x: np.append(x.sum(axis=0), len(x)))
    sums, n = found[:-1], int(found[-1])
    centre = np.rint(sums / n).astype(np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        x = (x - centre).astype(np.float64)
        total = np.zeros((size, size), np.int64)
        for at in range(0, len(x), 1024):  # few enough rows for exact products in floating point
            total += (x[at:at + 1024].T @ x[at:at + 1024]).astype(np.int64)
        return total.ravel()

    rest = (sums - n * centre).astype(np.longdouble) / n
    covariance = _summed(same, size, products).reshape(size, size).astype(np.longdouble) / n - np.outer(rest, rest)
    variances, axes = refined_axes(covariance)
    whole = float(np.trace(covariance))
    kept = np.flatnonzero(variances > 1e-12 * whole)[:components]
    scaled = axes[:, kept] / np.sqrt(variances[kept])
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(kept))).max(initial=0)
    return Whitening(n, sums, axes[:, kept], variances[kept], variances[kept] / (whole or 1), float(error))


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int] | np.ndarray:
    """The squared distance of each row to the mean, times n squared, exactly."""
    off = n * x - sums
    if float(np.abs(off).max(initial=0)) ** 2 * len(sums) < 2 ** 62:
        return (off * off).sum(axis=1)
    return (off.astype(object) ** 2).sum(axis=1).tolist()


def whiten(vectors: DataFrame, fitted: Whitening | None) -> DataFrame:
    """A row for each of ``vectors`` and component (from 1), with the whitened value.

    Vectors of another length than the longest ones take no part.  Rows that
    share a vec_id are separate.  ``deviation`` is exact; one that a long cannot hold is an error.
    """
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size, count = fitted.axes.shape
    centre = fitted.sums // fitted.n
    rest = (fitted.sums - fitted.n * centre) / fitted.n

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _steps(batch, size)
            values = ((x - centre) - rest) @ fitted.axes / np.sqrt(fitted.variances)
            rows = pa.array(np.repeat(np.arange(len(x)), count))
            yield pa.RecordBatch.from_arrays([
                batch["vec_id"].take(rows), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(rows), fitted.n)),
                pa.array(_deviations(x, fitted.n, fitted.sums), pa.int64()).take(rows), pa.array(values.ravel()),
                pa.array(np.tile(fitted.explained, len(x))), pa.array(np.full(len(rows), fitted.identity_error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.where(F.size("vector") == size).mapInArrow(releasing(project), schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding projected on the eight main axes of all embeddings."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"))
    return whiten(vectors, fit_whitening(vectors))
