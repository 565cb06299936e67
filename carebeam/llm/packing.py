"""Packing of tokenized documents into training sequences of a fixed length.

The number of pieces of each length is all that planning needs, however many
documents there are.  Patterns of two or three length classes that fill a
sequence get repeat counts by non-negative least squares against those
numbers.  The rounded patterns are carried out with exact lengths that leave no
room, and the remaining pieces go by best fit, longest first.
The plan, a short table of (length, ranks, sequences), is then applied to the
pieces as a Spark join on their rank within their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carebeam.llm.tokens import tokenizer_path, worker_encoder
from carebeam.session import materialize

SEQUENCE_TOKENS = 2048
CLASSES = 128
PLAN_SCHEMA = "length long, first_rank long, n long, first_sequence long, per_sequence long, place long"


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 600) -> np.ndarray:
    """x >= 0 with least |ax - b|, with few positive entries (an active-set method)."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    gain = a.T @ b
    tolerance = 1e-9 * max(1.0, np.abs(gain).max(initial=0))
    for _ in range(rounds):
        candidates = np.where(used, -np.inf, gain)
        if candidates.max(initial=-np.inf) <= tolerance:
            break
        used[candidates.argmax()] = True
        while True:
            fit = np.zeros_like(x)
            fit[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            negative = used & (fit <= 0)
            if not negative.any():
                break
            step = (x[negative] / (x[negative] - fit[negative] + 1e-300)).min()
            x += step * (fit - x)
            used &= x > 1e-12
            x[~used] = 0
        x = fit
        gain = a.T @ (b - a @ x)
    return x


class _Plan:
    """Places runs of equal pieces in runs of equally filled sequences."""

    def __init__(self, counts: np.ndarray, capacity: int):
        self.left, self.taken, self.capacity = counts.copy(), np.zeros_like(counts), capacity
        self.rows: list[tuple[int, ...]] = []
        self.open: dict[int, list[tuple[int, int]]] = {}  # room left -> runs (first sequence, how many)
        self.sequences = 0

    def new(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n

    def put(self, length: int, n: int, first: int, room: int, per: int = 1) -> None:
        """n pieces, `per` to a sequence, into the sequences from `first` on that have that room."""
        self.rows.append((length, int(self.taken[length]), n, first, per, self.capacity - room))
        self.taken[length] += n
        self.left[length] -= n

    def keep(self, room: int, first: int, n: int) -> None:
        if room and n:
            self.open.setdefault(room, []).append((first, n))


def plan_packing(counts: np.ndarray, capacity: int = SEQUENCE_TOKENS, classes: int = CLASSES) -> tuple[list, int]:
    """Plan rows (see PLAN_SCHEMA) for counts[length] pieces, and the number of sequences.

    Where pieces over half a sequence abound, each needs a sequence of its own,
    and patterns without one would use up their partners.  So the patterns are
    fitted with and without that condition, and the shorter plan counts.
    """
    width = -(-capacity // classes)
    top = -(-capacity // width)
    rest = lambda *used: top + 1 - sum(used)
    patterns = [(i, rest(i)) for i in range((top + 2) // 2, top + 1)]
    patterns += [(i, j, rest(i, j)) for i in range(1, top + 1) for j in range(1, i + 1) if 1 <= rest(i, j) <= j]
    plans = [_plan(np.asarray(counts, dtype=np.int64), capacity, width, some)
             for some in (patterns, [x for x in patterns if x[0] > top // 2 + 1])]
    best = min(plans, key=lambda plan: plan.sequences)
    return best.rows, best.sequences


def _plan(counts: np.ndarray, capacity: int, width: int, patterns: list[tuple[int, ...]]) -> _Plan:
    plan = _Plan(counts, capacity)
    if full := int(counts[capacity]):
        plan.put(capacity, full, plan.new(full), capacity)
    by_class = np.bincount(-(-np.arange(capacity + 1) // width), weights=plan.left)
    a = np.zeros((len(by_class), len(patterns)))
    for k, pattern in enumerate(patterns):
        np.add.at(a[:, k], list(pattern), 1)
    repeats = np.floor(nonnegative_least_squares(a, by_class)).astype(np.int64)
    for k in np.argsort(-repeats, kind="stable"):
        if repeats[k]:
            _fill(plan, patterns[k], int(repeats[k]), width)
    _best_fit(plan)
    return plan


def _fill(plan: _Plan, pattern: tuple[int, ...], n: int, width: int) -> None:
    """Up to n sequences of a pattern, of exact lengths that fill them to the last token."""
    span = lambda c: range(min(c * width, plan.capacity), (c - 1) * width, -1)
    for longest in span(pattern[0]):
        for middle in span(pattern[1]) if len(pattern) == 3 else (0,):
            lengths = [x for x in (longest, middle, plan.capacity - longest - middle) if x]
            if len(lengths) < len(pattern):
                continue
            take = min(n, *(int(plan.left[x]) // lengths.count(x) for x in lengths))
            if take > 0:
                first, room, n = plan.new(take), plan.capacity, n - take
                for length in lengths:
                    plan.put(length, take, first, room)
                    room -= length


def _best_fit(plan: _Plan) -> None:
    """All remaining pieces, longest first, each where the least room is left over."""
    for length in range(plan.capacity - 1, 0, -1):
        while left := int(plan.left[length]):
            room = min((r for r in plan.open if r >= length), default=None)
            if room is None:
                per = min(plan.capacity // length, left)
                n = left // per
                plan.put(length, n * per, first := plan.new(n), plan.capacity, per)
                plan.keep(plan.capacity - per * length, first, n)
                continue
            first, have = plan.open[room].pop()
            if not plan.open[room]:
                del plan.open[room]
            per = min(room // length, left)
            n = min(have, left // per)
            plan.put(length, n * per, first, room, per)
            plan.keep(room - per * length, first, n)
            plan.keep(room, first + n, have - n)


PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, id_bytes: int = 4) -> DataFrame:
    """Token ids of each whole document, closed by id 0, in pieces of at most `capacity` ids.

    Only a document that is longer gets more than one piece; its first one may
    be shorter than the rest.  ids holds little-endian unsigned numbers of id_bytes.
    A null text counts as empty and gives the closing id alone.  Repeated rows
    give repeated pieces; further columns of docs are ignored.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 500):
                out = []
                for doc_id, text in zip(batch.doc_id[at:at + 500], batch.text[at:at + 500]):
                    ids = encoder.ids(text)
                    if id_bytes < 4 and ids.max(initial=0) >= 256 ** id_bytes:
                        raise ValueError(f"token ids need more than {id_bytes} bytes")
                    data = ids.astype(f"<u{id_bytes}").tobytes() + bytes(id_bytes)
                    n = len(data) // id_bytes
                    start, end = 0, n % capacity or min(n, capacity)
                    for piece in range(-(-n // capacity)):
                        out.append((doc_id, piece, start, end - start, data[id_bytes * start:id_bytes * end]))
                        start, end = end, end + capacity
                yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(cut, PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds sequence_id and offset: where each piece lies, with no gap from 0 on in any sequence.

    pieces needs doc_id, piece and length (1 to capacity) and is read three
    times, so it should be stored.  Its other columns are kept.
    """
    spark = pieces.sparkSession
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():  # one row for each length at most
        counts[row["length"]] = row["count"]
    rows, _ = plan_packing(counts, capacity)
    plan = spark.createDataFrame(pd.DataFrame(rows, columns=[c.split()[0] for c in PLAN_SCHEMA.split(", ")], dtype="int64"),
                                 PLAN_SCHEMA)

    # A rank within each length, from 0, in shares, as one length may hold a third of all pieces.
    shares = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("_share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    before = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("length", "_share").agg(F.count("*").alias("_n"))
              .select("length", "_share", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy("length", "_share").orderBy("doc_id", "piece")
    ranked = (dealt.join(starts, ["length", "_share"])
              .withColumn("_rank", F.col("_before") + F.row_number().over(within) - 1))

    # The plan has a few rows for each length, whatever the number of pieces.
    nth = F.col("_rank") - F.col("first_rank")
    placed = ranked.join(F.broadcast(plan.withColumnRenamed("length", "_length")),
                         (F.col("length") == F.col("_length")) & (nth >= 0) & (nth < F.col("n")))
    return placed.select(*[F.col(c) for c in pieces.columns],
                         (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
                         (F.col("place") + nth % F.col("per_sequence") * F.col("length")).alias("offset"))


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """One row for each sequence, ready for training: sequence_id, length, ids and pieces.

    ids has the token ids of all its pieces in place, as cut_documents wrote
    them.  pieces says from which document each part comes: offset,
    doc_id, piece, start and length, in order of offset.
    """
    place = ["offset", "doc_id", "piece", "start", "length"]
    parts = placed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct(*place, "ids"))).alias("parts"))
    return parts.select("sequence_id", F.aggregate("parts", F.lit(0).cast("long"), lambda n, part: n + part["length"]).alias("length"),
                        F.aggregate("parts", F.lit(b""), lambda whole, part: F.concat(whole, part["ids"])).alias("ids"),
                        F.transform("parts", lambda part: F.struct(*[part[c].alias(c) for c in place])).alias("pieces"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place of every piece of every document, with a CRC-32 of its ids in place of the ids."""
    pieces = cut_documents(docs, tokenizer, capacity).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(materialize(pieces, "pieces"), capacity)


def pack_sequences(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, id_bytes: int = 4) -> DataFrame:
    """The training sequences of all documents, with their token ids (see assemble_sequences)."""
    return assemble_sequences(pack_pieces(materialize(cut_documents(docs, tokenizer, capacity, id_bytes), "pieces"), capacity))


def pack_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path("byte_bpe_50k.json"))
