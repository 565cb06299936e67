"""A quality score for documents from the shape of their text.

Each class of labelled documents is described by the mean and covariance of a
few text statistics.  The covariances are shrunk towards the pooled one, so
that few labels suffice, and a document's score follows from the difference of
its log-densities under both classes.
"""

from __future__ import annotations

import math
import operator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.session import materialize

THRESHOLD = 0.3
SHRINKAGE = 0.1

UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
PROSE_SIGNS = b" \t\r\n.,;:'\"()-?"
NOT_SYMBOLS = LETTERS + PROSE_SIGNS + b"0123456789"
STATISTICS = ("length", "word length", "symbols", "capitals", "repeats", "variety", "line length")


def text_statistics(text: str) -> list[float]:
    """Logarithms of smoothed shares, which are near normal; short texts lean towards ordinary values."""
    data = text.encode()
    words = data.split()
    n, size = len(words), len(data)
    letters = size - len(data.translate(None, LETTERS))
    capitals = size - len(data.translate(None, UPPER))
    symbols = len(data.translate(None, NOT_SYMBOLS))
    repeats = sum(map(operator.eq, words, words[1:]))
    return [
        math.log1p(n),
        math.log((letters + 50) / (n + 10)),
        math.log((symbols + 0.2) / (n + 20)),
        math.log((capitals + 3) / (letters + 100)),
        math.log((repeats + 0.2) / (n + 20)),
        math.log((len(set(words)) + 20) / (n + 20)),
        math.log((n + 40) / (data.count(b"\n") + 1 + 2)),
    ]


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and stats for each row of docs; a null text counts as empty."""

    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(text_statistics)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), of(F.coalesce("text", F.lit(""))).alias("stats"))


class Discriminant:
    """Quadratic discriminant of two normal classes; moments is (rows, sums, sums of products) of each."""

    def __init__(self, moments: dict[int, tuple[int, np.ndarray, np.ndarray]], shrinkage: float = SHRINKAGE):
        self.share = (moments[1][0] + 1) / (moments[0][0] + moments[1][0] + 2)
        self.classes = []
        width = len(STATISTICS)
        if min(moments[0][0], moments[1][0]) < 2:
            return  # with one class alone, its share is all there is to know
        means = {k: s / n for k, (n, s, _) in moments.items()}
        scatter = {k: p - n * np.outer(means[k], means[k]) for k, (n, _, p) in moments.items()}
        pooled = (scatter[0] + scatter[1]) / (moments[0][0] + moments[1][0]) + 1e-4 * np.eye(width)
        for k in (0, 1):
            n = moments[k][0]
            # Less weight for a covariance of few rows.
            own = (1 - shrinkage) * n / (n + 5 * width)
            factor = np.linalg.cholesky(own * scatter[k] / n + (1 - own) * pooled)
            self.classes.append((means[k], np.linalg.inv(factor), np.log(np.diag(factor)).sum()))

    def scores(self, stats: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        odds = np.full(len(stats), math.log(self.share / (1 - self.share)))
        if self.classes:
            density = [-0.5 * (((stats - mean) @ whiten.T) ** 2).sum(1) - size for mean, whiten, size in self.classes]
            odds += density[1] - density[0]
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def fit_discriminant(stats: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fits on all rows of stats with a label (doc_id, label: 0 or 1); only sums come to the driver."""
    width = len(STATISTICS)
    x = [F.col("stats")[i] for i in range(width)]
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    sums = (stats.join(labels.where("label in (0, 1)").select("doc_id", "label"), "doc_id").groupBy("label")
            .agg(F.count("*").alias("n"), F.array(*[F.sum(v) for v in x]).alias("s"),
                 F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("p")).collect())
    moments = {k: (0, np.zeros(width), np.zeros((width, width))) for k in (0, 1)}
    for row in sums:
        products = np.zeros((width, width))
        for (i, j), value in zip(pairs, row["p"]):
            products[i, j] = products[j, i] = value
        moments[row["label"]] = row["n"], np.array(row["s"]), products
    return Discriminant(moments, shrinkage)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, shrinkage: float = SHRINKAGE) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1: good) for each row of docs.

    labels (doc_id, label) are the rows to learn from.  Without labels of both
    classes every document gets the share of good ones.  Null texts count as
    empty, repeated rows stay repeated, further columns are ignored.
    """
    stats = materialize(with_statistics(docs), "text-statistics")
    model = fit_discriminant(stats, labels, shrinkage)

    @F.pandas_udf("double")
    def score(stats: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array(stats.tolist()).reshape(-1, len(STATISTICS))))

    return stats.select("doc_id", score("stats").alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def held_out(folds: int, fold: int):
    """Whether a document is kept from training: a stable share, chosen by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return labels.where(~held_out(5, 0)).select("doc_id", F.col("quality").alias("label"))


def score_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    scored = score_quality(spark.read.parquet(f"{folder}/documents.parquet"), training_labels(spark, folder))
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted")


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, shrinkage: float = SHRINKAGE) -> DataFrame:
    """The rows of docs that score_quality would predict to be good, with all their columns."""
    model = fit_discriminant(with_statistics(docs), labels, shrinkage)

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        stats = np.array([text_statistics(t) for t in texts]).reshape(-1, len(STATISTICS))
        return pd.Series(model.scores(stats) >= threshold)

    return docs.where(good(F.coalesce("text", F.lit(""))))
