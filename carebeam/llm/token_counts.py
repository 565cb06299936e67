"""Token counts of whole documents without a shuffle.

Texts are cut at single spaces, where byte-level tokenizers always begin a new
pre-token.  The count for each piece comes from a table in two tiers: words
that the vocabulary itself holds as one token, shared by broadcast, and pieces
that the worker has met before.  Only the remaining ones are encoded, a block
at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.llm.tokens import TextEncoder, tokenizer_path, worker_encoder

TOKEN_LIMIT = 512
BLOCK_CHARS = 2_000_000
KNOWN_PIECES = 1_000_000
#: Longer pieces may hold more white space than the fast encoder takes at once; their texts are encoded whole.
LONG_PIECE = 10_000


def frequent_lengths(encoder: TextEncoder) -> dict[str, int]:
    """Words that the vocabulary holds with a leading space: one token each.

    A BPE vocabulary is made of what was frequent, and its size is fixed, so
    this table is small whatever the corpus.
    """
    if encoder.fast is None:
        return {}
    words = (w[1:].decode("utf-8", "ignore") for w in encoder.ranks if w[:1] == b" ")
    return {w: 1 for w in words if w.isalpha() and len(encoder.ids(" " + w)) == 1}


class PieceCounter:
    """Counts by look-up; `known` starts as the frequent words and never outgrows its limit."""

    def __init__(self, encoder: TextEncoder, frequent: dict[str, int], limit: int = KNOWN_PIECES):
        self.encoder, self.frequent, self.limit, self.known = encoder, frequent, limit, dict(frequent)
        if encoder.fast is not None:
            self.bytes_of = np.zeros(max([*encoder.ranks.values(), *encoder.special.values()]) + 1, dtype=np.int64)
            for word, i in encoder.ranks.items():
                self.bytes_of[i] = len(word)

    def learn(self, pieces: list[str]) -> None:
        """Counts for new pieces, encoded as one text; None where a count depends on the neighbours."""
        plain = []
        for p in pieces:
            if not p or p[0].isspace() or len(p) > LONG_PIECE or any(s in p for s in self.encoder.special):
                self.known[p] = None
            else:
                plain.append(p)
        ids = self.encoder.fast.encode_to_numpy(" " + " ".join(plain)) if plain else []
        ends = np.cumsum([len(p.encode()) + 1 for p in plain])
        upto = np.searchsorted(np.cumsum(self.bytes_of[ids]), ends, side="left") + 1
        self.known.update(zip(plain, np.diff(upto, prepend=0).tolist()))

    def count(self, texts: list[str]) -> list[int]:
        if self.encoder.fast is None:
            return [len(self.encoder.ids(t)) for t in texts]
        pieces = [t.split(" ") for t in texts]
        heads = [p.pop(0) for p in pieces]
        new = set().union(*pieces).difference(self.known)
        if len(self.known) + len(new) > self.limit:
            self.known = dict(self.frequent)
            new = set().union(*pieces).difference(self.known)
        self.learn(list(new))
        out = []
        for text, head, rest in zip(texts, heads, pieces):
            try:
                out.append(len(self.encoder.ids(head)) + sum(map(self.known.__getitem__, rest)))
            except TypeError:
                out.append(len(self.encoder.ids(text)))
        return out


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit for every row of docs.

    A null text counts as empty.  Repeated rows are counted each; further
    columns of docs are ignored.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_lengths(worker_encoder(tokenizer)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _worker_counter(tokenizer, frequent.value)
        for batch in batches:
            texts, block, chars, counts = batch.text.tolist(), [], 0, []
            for text in texts:
                block.append(text)
                chars += len(text)
                if chars >= BLOCK_CHARS:
                    counts += counter.count(block)
                    block, chars = [], 0
            counts += counter.count(block)
            yield pd.DataFrame({"doc_id": batch.doc_id, "n_bytes": batch.n_bytes, "n_tokens": counts})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return (texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
            .mapInPandas(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


_counters: dict[str, PieceCounter] = {}


def _worker_counter(tokenizer: str, frequent: dict[str, int]) -> PieceCounter:
    """One counter for each Python worker, kept over its tasks."""
    if tokenizer not in _counters:
        _counters[tokenizer] = PieceCounter(worker_encoder(tokenizer), frequent)
    return _counters[tokenizer]


def count_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path("byte_bpe_50k.json"))
