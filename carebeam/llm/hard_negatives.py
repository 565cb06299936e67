"""Hard negatives for contrastive training: wrong answers that score close to right ones.

For an anchor and a row of its label, a hard negative is a row of another label
whose inner product with the anchor is a given share of the right row's.  Every
row has a summary: the mean and deviation of each segment of its vector.  The
product of two means, plus or minus that of the deviations, bounds a segment's
part of the inner product, so most pairs are dropped from coarse segments, the
next ones from finer segments, and only the rest are scored exactly.

Anchors are broadcast in blocks of a fixed size.  Each task keeps the best rows
that it has met for every anchor, which raises the bar for the rows after them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carebeam.llm.whitening import complete
from carebeam.session import materialize, scratch_path

POSITIVES, NEGATIVES = 5, 3
#: A negative's score lies between these percentages of the positive's.
LEAST, MOST = 50, 95
#: Embedding entries are turned into whole numbers, this many steps to one.
STEPS = 256
ANCHORS_AT_ONCE = 8192
#: Pairs of an anchor and a row that are looked at together.
PAIRS_AT_ONCE = 4_000_000
#: Segments of a vector, from coarse to fine.
SEGMENTS = (1, 4, 16)


@dataclass
class Summary:
    """Means and deviations of segments, scaled so that a product of two of them is a segment's part of a score."""
    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, segments: int) -> Summary:
        starts = np.unique(np.linspace(0, vectors.shape[1], segments, endpoint=False).astype(int))
        sizes = np.diff([*starts, vectors.shape[1]])
        means = np.add.reduceat(vectors, starts, axis=1) / sizes
        squares = np.add.reduceat((vectors - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1)
        return cls(means * np.sqrt(sizes), np.sqrt(squares))

    def bounds(self, other: Summary) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest score of each pair."""
        middle, reach = self.means @ other.means.T, self.deviations @ other.deviations.T
        reach += 1e-9 * (np.abs(middle) + reach) + 1e-9  # rounding never drops a pair
        return middle - reach, middle + reach

    def part(self, rows: np.ndarray) -> Summary:
        return Summary(self.means[rows], self.deviations[rows])


def scored_pairs(anchors: np.ndarray, summaries: list[Summary], vectors: np.ndarray, allowed: np.ndarray,
                 low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, row and exact score of all allowed pairs whose score lies from the anchor's low to its high.

    A finer level looks only at anchors and rows that still have a pair left.
    When a level drops next to nothing, the finer ones would cost more than the
    scores themselves.
    """
    a, v = np.arange(len(anchors)), np.arange(len(vectors))
    for segments, summary in zip(SEGMENTS, summaries):
        before = allowed.sum()
        least, greatest = summary.part(a).bounds(Summary.of(vectors[v], segments))
        allowed = allowed & (greatest >= low[a, None]) & (least <= high[a, None])
        rows, columns = allowed.any(1), allowed.any(0)
        a, v, allowed = a[rows], v[columns], allowed[rows][:, columns]
        if allowed.sum() > 0.9 * before:
            break
    scores = anchors[a] @ vectors[v].T
    i, j = np.nonzero(allowed & (scores >= low[a, None]) & (scores <= high[a, None]))
    return a[i], v[j], scores[i, j]


def best_of(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best rows (place, vec_id, score) of each place, best first; ties go to the smaller vec_id."""
    found = found.sort_values(["place", "score", "vec_id"], ascending=[True, False, True], ignore_index=True)
    return found[found.groupby("place").cumcount() < k]


@dataclass
class Search:
    """A block of anchors and, for each, the ranges of scores that are asked for; a place is one such range."""
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray  # one row for each anchor, one column for each range
    high: np.ndarray
    same_label: bool
    k: int

    def run(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The best rows of a task for each place."""
        summaries = [Summary.of(self.vectors, s) for s in SEGMENTS]
        best, bar = pd.DataFrame({"place": [], "vec_id": [], "score": []}).astype("int64"), self.low.copy()
        most, step = max(1, PAIRS_AT_ONCE // len(self.ids)), 8
        for batch in batches:
            ids, labels, vectors = batch.vec_id.to_numpy(), batch.label.to_numpy(), np.array(batch.x.tolist(), dtype=np.float64)
            start = 0
            while start < len(ids):
                # Few rows first: until an anchor has its best ones, every row passes.
                rows = slice(start, start + min(step, most))
                start, step = rows.stop, min(2 * step, most)
                allowed = ((self.labels[:, None] == labels[rows]) == self.same_label) & (self.ids[:, None] != ids[rows])
                a, v, scores = scored_pairs(self.vectors, summaries, vectors[rows], allowed, bar.min(1), self.high.max(1))
                fits = (scores[:, None] >= bar[a]) & (scores[:, None] <= self.high[a])
                pair, column = np.nonzero(fits)
                if not len(pair):
                    continue
                new = pd.DataFrame({"place": a[pair] * bar.shape[1] + column, "vec_id": ids[rows][v[pair]], "score": scores[pair].astype("int64")})
                best = best_of(pd.concat([best, new]), self.k)
                worst = best.groupby("place").score.agg(["size", "last"])
                full = worst[worst["size"] == self.k]
                bar.flat[full.index.to_numpy()] = full["last"].to_numpy()
        yield best


def _search(rows: DataFrame, search: Search) -> DataFrame:
    """place, rank, vec_id and score: the best rows for each place of a search."""
    shared = rows.sparkSession.sparkContext.broadcast(search)
    best = Window.partitionBy("place").orderBy(F.desc("score"), "vec_id")
    return (rows.mapInPandas(lambda batches: shared.value.run(batches), "place long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= search.k))


def _of_block(rows: DataFrame, anchors: pd.DataFrame, positives: int, negatives: int, least: int, most: int) -> DataFrame | None:
    """Hard negatives of one block of anchors; None if no anchor has a positive."""
    ids, labels = anchors.vec_id.to_numpy(), anchors.label.to_numpy()
    vectors = np.array(anchors.x.tolist(), dtype=np.float64)
    anywhere = np.full((len(ids), 1), np.inf)
    right = _search(rows, Search(ids, labels, vectors, -anywhere, anywhere, True, positives)).toPandas()
    if not len(right):
        return None
    low, high = np.full((len(ids), positives), np.inf), np.full((len(ids), positives), -np.inf)
    place, score = (right.place * positives + right["rank"] - 1).to_numpy(), right.score.to_numpy()
    low.flat[place], high.flat[place] = -(-least * score // 100), most * score // 100
    wrong = _search(rows, Search(ids, labels, vectors, low, high, False, negatives))
    known = rows.sparkSession.createDataFrame(pd.DataFrame({
        "place": place, "anchor_id": ids[right.place], "positive_id": right.vec_id, "positive_score": right.score}))
    return (wrong.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(F.broadcast(known), "place")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        least: int = LEAST, most: int = MOST, anchors_at_once: int = ANCHORS_AT_ONCE) -> DataFrame:
    """Up to `negatives` rows of another label for each anchor and each of its best `positives` rows of the same label.

    vectors has vec_id, label and x (an array of whole numbers); anchors tells
    which rows to search for.  Scores are inner products, higher ones first,
    ties by smaller vec_id; they are exact up to 2^53.  Null ids, labels and
    vectors take no part, nor do vectors of another length than most have.
    Rows that repeat a vec_id count as one, the least by label and vector.
    Further columns are ignored.  Anchors without a positive, or without a row
    in the range, have no rows.
    """
    out = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark = vectors.sparkSession
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                           F.col("x").cast("array<long>").alias("x"), F.coalesce(anchors, F.lit(False)).alias("asks"))
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("x") > 0))
            .groupBy("vec_id").agg(F.min(F.struct("label", "x", "asks")).alias("r")).select("vec_id", "r.*"))
    rows = materialize(rows, "labelled-vectors")
    common = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if common is None:
        return spark.createDataFrame([], out)
    rows = rows.where(F.size("x") == common["width"])
    asking = rows.where("asks").drop("asks")
    blocks = -(-asking.count() // anchors_at_once)
    if blocks > 1:
        asking = materialize(asking.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
                             .repartitionByRange(blocks, "block").sortWithinPartitions("block"), "anchors")
    found = []
    for block in range(blocks):
        own = asking.where(F.col("block") == block) if blocks > 1 else asking
        own = own.select("vec_id", "label", "x").toPandas()  # anchors_at_once rows, about
        mined = _of_block(rows.select("vec_id", "label", "x"), own, positives, negatives, least, most) if len(own) else None
        if mined is not None:
            found.append(scratch_path(spark, "hard-negatives"))
            mined.write.parquet(found[-1])
    return spark.read.schema(out).parquet(*found) if found else spark.createDataFrame([], out)


def hard_negatives_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding; every seventh one has its label moved on by one, as noise to learn from."""
    stored = spark.read.parquet(f"{folder}/embeddings.parquet").where(complete(F.col("embedding")))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    entries = F.transform(F.col("embedding").cast("array<double>"), lambda c: F.floor(STEPS * c))
    return mine_hard_negatives(stored.select("vec_id", moved.alias("label"), entries.alias("x")), F.col("vec_id") % 50 == 0)
