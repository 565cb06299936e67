"""Nearest neighbours of query vectors by an adaptive dimension scan.

Vectors are filed in lists around k-means centres, and a query looks into the
lists nearest to it.  There it meets rotated vectors block by block of columns.
After a rotation any few columns estimate the whole distance, so after each
block a hypothesis test drops the candidates whose distance is already too
large to be among the nearest.  The survivors get their exact distance from the
original vectors.

The index (rotation, centres, number of lists to look into) is fitted on a
bounded sample; all vectors are filed and searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carebeam.session import materialize

NEIGHBOURS = 10
SAMPLE_ROWS = 20_000
LIST_ROWS = 500
MAX_LISTS = 4096
#: Share of sampled true neighbours that the lists looked into must hold.
COVERAGE = 0.98
#: Columns in a block, and how many standard errors an estimate must lie above the bound to be dropped.
BLOCK_COLUMNS = 16
ERRORS = 2.1
#: Vectors and queries that meet in one task's group, about.
GROUP_ROWS = 4000


def usable(vector: Column) -> Column:
    """Neither null, empty nor zero, with finite components only."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


@dataclass
class Index:
    rotation: np.ndarray
    centres: np.ndarray
    probes: int
    sizes: np.ndarray | None = None  # vectors filed in each list

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Squared distances to the centres, less the vectors' own squared length."""
        return (self.centres ** 2).sum(1) - 2 * vectors @ self.centres.T


def fit_index(sample: np.ndarray, rows: int, k: int, rounds: int = 10, seed: int = 7) -> Index:
    """Rotation, centres and number of probes from a sample of the vectors."""
    random = np.random.default_rng(seed)
    rotation = np.linalg.qr(random.normal(size=(sample.shape[1],) * 2))[0]
    lists = int(np.clip(rows // LIST_ROWS, 1, min(MAX_LISTS, max(1, len(np.unique(sample, axis=0)) // 8))))
    index = Index(rotation, sample[random.choice(len(sample), lists, replace=False)].copy(), 1)
    for _ in range(rounds):
        own = index.distances(sample).argmin(1)
        n = np.bincount(own, minlength=lists)
        sums = np.zeros_like(index.centres)
        np.add.at(sums, own, sample)
        index.centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], sample[random.choice(len(sample), lists)])
    own = index.distances(sample).argmin(1)
    queries = sample[random.choice(len(sample), min(300, len(sample)), replace=False)]
    near = np.argsort((sample ** 2).sum(1) - 2 * queries @ sample.T, axis=1)[:, :k + 1]
    place = np.argsort(np.argsort(index.distances(queries), axis=1), axis=1)  # of each list, for each query
    index.probes = 1 + int(np.quantile(np.take_along_axis(place, own[near], axis=1), COVERAGE))
    return index


def nearest_in_group(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, rotated: np.ndarray,
                     rotated_query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact distances of the k nearest, nearest first and then by id; the query's own id is left out."""
    width = vectors.shape[1]
    exact = lambda rows: np.sqrt(((vectors[rows] - query) ** 2).sum(1))
    left = np.flatnonzero(ids != query_id)
    if len(left) > 4 * k:
        bound = np.sort(exact(left[:4 * k]))[k - 1]
        partial = np.zeros(len(left))
        for start in range(0, width, BLOCK_COLUMNS):
            end = min(width, start + BLOCK_COLUMNS)
            partial += ((rotated[left, start:end] - rotated_query[start:end]) ** 2).sum(1)
            # At the last block the partial distance is the whole one, but for rounding.
            slack = 1 + ERRORS / np.sqrt(end) if end < width else 1 + 1e-9
            keep = np.sqrt(partial * width / end) <= bound * slack + 1e-9
            left, partial = left[keep], partial[keep]
    distances = exact(left)
    order = np.lexsort((ids[left], distances))[:k]
    return ids[left][order], distances[order]


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), dtype=np.float64)


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = NEIGHBOURS) -> DataFrame:
    """query_id, rank (from 1), vec_id and score (Euclidean distance) of each query's k nearest other vectors.

    vectors has vec_id and embedding; queries tells which of its rows are
    searched for.  Ties go to the smaller vec_id, and a query with fewer than k
    others gets them all.  Unusable vectors take no part, nor do those of
    another length than most have.  Rows that repeat a vec_id count as one.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"),
        F.coalesce(queries, F.lit(False)).alias("asked"))
    lengths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == lengths["width"])
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toPandas()
    index = fit_index(_matrix(sample.vector), lengths["count"], k)
    fitted = spark.sparkContext.broadcast(index)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(list=fitted.value.distances(_matrix(batch.vector)).argmin(1))

    filed = materialize(rows.mapInPandas(file, "vec_id long, vector array<double>, asked boolean, list int"), "filed-vectors")
    index.sizes = np.zeros(len(index.centres), dtype=np.int64)
    for row in filed.groupBy("list").count().collect():  # MAX_LISTS rows at most
        index.sizes[row["list"]] = row["count"]
    sized = spark.sparkContext.broadcast(index)

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = sized.value
        for batch in batches:
            order = np.argsort(index.distances(_matrix(batch.vector)), axis=1)
            reached = np.cumsum(index.sizes[order], axis=1)
            enough = np.maximum(index.probes, (reached <= k).sum(1) + 1)
            yield batch[["vec_id", "vector"]].assign(list=[o[:n] for o, n in zip(order, enough)])

    probing = materialize(filed.where("asked").mapInPandas(probe, "vec_id long, vector array<double>, list array<int>")
                          .withColumn("list", F.explode("list")), "probes")

    # Both sides of a crowded list are dealt into shares, and every share of one meets every share of the other.
    shares = lambda n: F.greatest(F.lit(1), F.ceil(n / GROUP_ROWS)).cast("int")
    asked = probing.groupBy("list").agg(shares(F.count("*")).alias("query_shares"))
    held = filed.groupBy("list").agg(shares(F.count("*")).alias("vector_shares"))
    plan = F.broadcast(held.join(asked, "list"))  # MAX_LISTS rows at most
    share = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    met = (filed.join(plan, "list").select("list", share("vector_shares").alias("v"), every("query_shares").alias("q"),
                                           F.lit(False).alias("asks"), "vec_id", "vector")
           .union(probing.join(plan, "list").select("list", every("vector_shares").alias("v"), share("query_shares").alias("q"),
                                                    F.lit(True).alias("asks"), "vec_id", "vector")))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        held, asks = group[~group.asks].drop_duplicates("vec_id"), group[group.asks]
        out = []
        if len(held):
            rotation = fitted.value.rotation
            vectors, ids = _matrix(held.vector), held.vec_id.to_numpy()
            rotated = vectors @ rotation
            for query_id, query in zip(asks.vec_id, asks.vector):
                found, scores = nearest_in_group(ids, vectors, query_id, query, rotated, query @ rotation, k)
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": found, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = met.groupBy("list", "v", "q").applyInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
