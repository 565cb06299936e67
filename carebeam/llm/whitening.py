"""Whitening of embeddings: uncorrelated components of equal variance.

The covariance matrix is small however many vectors there are, so Spark sums it
up and the driver takes it apart: a pivoted Cholesky factor, then one-sided
Jacobi rotations of that factor's columns until they are orthogonal.  Their
squared lengths are the eigenvalues, their directions the components.  Working
on the factor keeps small eigenvalues accurate, and a covariance matrix without
full rank gives a factor with fewer columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 8
#: Embedding entries are turned into whole numbers: this many steps to one, moved up by the offset.
STEPS, OFFSET = 1024, 100_000
EPSILON = np.finfo(np.float64).eps


def complete(vector: Column) -> Column:
    """Neither null nor empty, without null or non-finite entries."""
    finite = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def pivoted_cholesky(covariance: np.ndarray) -> np.ndarray:
    """A factor whose product with its transpose is the covariance matrix.

    Each column belongs to the dimension with the most variance left, and the
    dimensions of earlier columns have none left in it: a triangle, but for the
    order of its rows.  It ends when nothing but rounding is left.
    """
    width = len(covariance)
    factor, left = np.zeros((width, width)), np.diag(covariance).copy()
    least = width * EPSILON * left.max()
    taken: list[int] = []
    while len(taken) < width and left.max() > least:
        k, pivot = len(taken), int(left.argmax())
        column = (covariance[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        column[taken] = 0
        factor[:, k] = column
        left -= column ** 2
        taken.append(pivot)
        left[taken] = 0
    return factor[:, :len(taken)]


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """The factor with its columns rotated in pairs until all are orthogonal, longest first.

    Pairs are drawn as in a round-robin tournament, so half of all columns turn
    at once and each sweep lets every two of them meet.
    """
    width, rank = factor.shape
    columns = np.zeros((rank + rank % 2, width))
    columns[:rank] = factor.T
    seats = np.arange(len(columns))
    for _ in range(sweeps):
        turned = False
        for _ in range(len(seats) - 1):
            a, b = seats[:len(seats) // 2], seats[len(seats) // 2:][::-1]
            x, y = columns[a], columns[b]
            xx, yy, xy = (x * x).sum(1), (y * y).sum(1), (x * y).sum(1)
            slanted = np.abs(xy) > width * EPSILON * np.sqrt(xx * yy)
            if slanted.any():
                turned = True
                ratio = (yy - xx) / (2 * np.where(slanted, xy, 1))
                tangent = np.where(slanted, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)[:, None]
                cosine = 1 / np.hypot(1, tangent)
                columns[a], columns[b] = cosine * (x - tangent * y), cosine * (y + tangent * x)
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if not turned:
            break
    lengths = (columns ** 2).sum(1)
    return columns[np.argsort(-lengths, kind="stable")[:rank]].T


@dataclass
class Whitening:
    """What turns a vector of whole numbers into whitened components."""
    rows: int
    sums: np.ndarray
    values: np.ndarray = None  # eigenvalues, falling
    components: np.ndarray = None  # one column for each eigenvalue
    variance: float = 0.0  # of all dimensions together

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors less their mean; its whole part is taken off before anything is rounded."""
        whole, rest = np.divmod(self.sums, self.rows)
        return (vectors - whole) - rest / self.rows

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components / np.sqrt(self.values)


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(-1, width)


def _summed(vectors: DataFrame, width: int, kind: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of part(block) over all blocks of vectors; each task adds up its own blocks first.

    The result has a size that depends on the width of the vectors alone.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(_matrix(batch, width))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total])], names=["part"])

    parts = vectors.select("x").mapInArrow(add, f"part array<{kind}>").select(F.posexplode("part").alias("at", "value"))
    rows = parts.groupBy("at").agg(F.sum("value").alias("value")).toPandas().sort_values("at")
    return rows["value"].to_numpy()


def fit(vectors: DataFrame, width: int, rows: int, components: int = COMPONENTS) -> Whitening:
    """The whitening of all vectors (x: whole numbers), by the covariance with divisor `rows`."""
    model = Whitening(rows, _summed(vectors, width, "long", lambda x: x.sum(0)))
    upper = np.triu_indices(width)

    def scatter(block: np.ndarray) -> np.ndarray:
        centred = model.centred(block)
        return (centred.T @ centred)[upper]

    covariance = np.zeros((width, width))
    covariance[upper] = _summed(vectors, width, "double", scatter) / rows
    covariance = np.triu(covariance) + np.triu(covariance, 1).T
    columns = orthogonal_columns(pivoted_cholesky(covariance))[:, :components]
    model.values, model.variance = (columns ** 2).sum(0), float(np.trace(covariance))
    model.components = columns / np.sqrt(model.values)
    return model


def identity_error(vectors: DataFrame, width: int, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity matrix, at most."""
    def scatter(block: np.ndarray) -> np.ndarray:
        whitened = model.whitened(block)
        return (whitened.T @ whitened).ravel()

    size = len(model.values)
    return float(np.abs(_summed(vectors, width, "double", scatter).reshape(size, size) / model.rows - np.eye(size)).max())


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """A row for each vector and component, strongest component first, from vec_id and x (an array of longs).

    n is the number of vectors; deviation (decimal) is the exact sum over the
    dimensions of (n * x - sum of x) squared; whitened is the vector's place on
    the component in standard deviations; explained is the component's share of
    all variance; identity_error is one value for all rows: how far the whitened
    components are from being uncorrelated with variance one.

    Null and empty vectors and those of another length than most have take no
    part.  Repeated rows count each, and further columns are ignored.
    Components without variance are left out, so equal vectors or a single one
    give no rows.
    """
    out = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("x").cast("array<long>").alias("x")).where(F.size("x") > 0)
    common = kept.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], out)
    width, n = common["width"], common["count"]
    kept = kept.where(F.size("x") == width)
    model = fit(kept, width, n, components)
    if not len(model.values):
        return vectors.sparkSession.createDataFrame([], out)
    error = identity_error(kept, width, model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = pa.array(list(model.whitened(_matrix(batch, width))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("deviation"), places],
                                             names=["vec_id", "deviation", "places"])

    off = F.zip_with("x", F.lit(model.sums.tolist()), lambda x, s: (n * x - s).cast("decimal(19,0)"))
    deviation = F.aggregate(off, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    shares = F.lit((model.values / model.variance).tolist())
    return (kept.withColumn("deviation", deviation)
            .mapInArrow(project, "vec_id long, deviation decimal(38,0), places array<double>")
            .select("vec_id", "deviation", F.posexplode("places").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))


def whiten_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest components of all complete embeddings; a deviation too large for a long is null."""
    stored = spark.read.parquet(f"{folder}/embeddings.parquet")
    entries = F.transform(F.col("embedding").cast("array<double>"), lambda c: F.floor(STEPS * c) + OFFSET)
    rows = stored.where(complete(F.col("embedding"))).select("vec_id", entries.alias("x"))
    return whiten(rows).withColumn("deviation", F.expr("try_cast(deviation AS long)"))
