"""Near-duplicate documents by SimHash fingerprints.

A fingerprint sums up a text's word shingles in 64 bits; similar texts differ
in few.  Two fingerprints within the allowed distance must agree on all but
that many of the blocks they are split into, so joining on combinations of
blocks meets every such pair, and the pairs met are then verified.  Equal
fingerprints are merged first: thousands of copies make one row.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.operators.components import connected_components
from carebeam.session import materialize, number_rows

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

#: The bits of each byte value, lowest first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text, as a signed number; 0 for a text without words.

    Words are runs without ASCII white space, A-Z in lower case.  A bit is set
    if it is in more than half of the XXH64 hashes of the shingles, repeats
    included.  A text with fewer words is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = min(shingle_words, len(words))
    starts = [0, *(ends[:len(words) - n] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts, ends[n - 1:].tolist())], dtype="<u8")
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    ones = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ BITS
    return int(np.packbits(ones.ravel() * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fp for each row of docs; a null text has no words."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), of(F.coalesce("text", F.lit(""))).alias("fp"))


def close_pairs(representatives: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (a, b) of doc_id whose fingerprints (distinct, in fp) differ in 1 to max_distance bits.

    With three blocks more than the distance, every join key holds the 38 or 39
    bits of three blocks (for a distance of 2): wide enough that unrelated
    fingerprints rarely meet, even among many billions.
    """
    blocks = max_distance + 3
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [sum(1 << bit for bit in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    keys = []
    for i, kept in enumerate(combinations(masks, 3)):
        mask = sum(kept)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(i).alias("k"), F.col("fp").bitwiseAND(F.lit(signed)).alias("bits")))
    keyed = representatives.select("doc_id", "fp", F.explode(F.array(*keys)).alias("key")).select("doc_id", "fp", "key.*")
    one, two = keyed.alias("x"), keyed.alias("y")
    return one.join(two, (F.col("x.k") == F.col("y.k")) & (F.col("x.bits") == F.col("y.bits"))
                    & (F.col("x.fp") < F.col("y.fp"))
                    & (F.bit_count(F.col("x.fp").bitwiseXOR(F.col("y.fp"))) <= max_distance)
                    ).select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """doc_id, fp and component_id (the smallest doc_id reachable over links) for each row of docs.

    Documents link where their fingerprints differ in at most max_distance
    bits.  Null, empty and blank texts share fingerprint 0.  Repeated rows stay
    repeated; further columns of docs are ignored.  A row without an id links
    like any other; component_id is null only where no row of the group has one.
    """
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    last = prints.agg(F.max("doc_id")).first()[0] or 0
    # Fingerprints whose rows have no id get numbers above all ids, so that they never name a group that has one.
    distinct = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("doc_id"))
                           .withColumn("doc_id", F.coalesce("doc_id", F.lit(last + 1) + F.monotonically_increasing_id())), "distinct-fingerprints")
    components = connected_components(close_pairs(distinct, max_distance))
    name = F.coalesce("component", "doc_id")
    groups = distinct.join(components, distinct["doc_id"] == components["node"], "left").select(
        "fp", F.when(name <= last, name).alias("component_id"))
    return prints.join(materialize(groups, "groups"), "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """docs with one row of each group of near duplicates: that with the smallest doc_id.  All columns stay.

    Only texts decide what is a duplicate: different texts stay, also where
    their ids are null or equal.  A row without an id is kept if its group has
    no row with one.
    """
    rows = number_rows(docs, "numbered-documents")
    found = materialize(near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), shingle_words, max_distance)
                        .select(F.col("doc_id").alias("_row"), "component_id"), "near-duplicates")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    kept = (found.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id")
            .agg(F.min(order)["_row"].alias("_row")))
    # Rows meet by their own number, not by group: a group can hold a third of them.
    dropped = found.select("_row").join(kept, "_row", "left_anti")
    # They grow with the corpus, but are stored so small that Spark may broadcast them without the hint.
    return rows.join(dropped.hint("merge"), "_row", "left_anti").select(*docs.columns)


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
