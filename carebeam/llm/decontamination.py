"""Documents that contain passages of benchmark items.

An item is a set of windows of consecutive words; a document is hit where one
occurs in it word for word.  A window can only occur where its rarest shingle
does, so windows are indexed by that shingle alone: its prefix in an ordering
of shingles by how often the whole corpus has them.  The places where a
document holds such a shingle give candidate positions, which must lie inside
the document, and the words there are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.session import materialize, number_rows

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
#: A document is contaminated if at least one word in so many is hit.
HIT_SHARE = 20
#: Benchmark text that one pass over the documents looks for, at most; its index takes about a hundred times as much memory.
BLOCK_BYTES = 6_000_000
#: Words that are compared at once.
CHUNK_WORDS = 400_000

#: Lower-cases A-Z and blanks all other ASCII characters but digits.
WORD_BYTES = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else b + 32 if 65 <= b < 91 else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    return text.encode().translate(WORD_BYTES).split()


@dataclass
class Index:
    """The windows of a block of benchmark items; words, shingles and windows are numbered."""

    vocabulary: dict[bytes, int]
    windows: dict[int, np.ndarray]  # by length: a row of word numbers for each window
    names: dict[int, list[list[str]]]  # by length: the ids of the items that have the window
    prefixes: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] | None = None

    def shingles(self, ids: np.ndarray, size: int) -> np.ndarray:
        """A number for the shingle at each place; -1 where it has a word that no item has."""
        n, base = max(0, ids.shape[-1] - size + 1), len(self.vocabulary) + 1
        keys, known = np.int64(0), True
        for i in range(size):
            keys = keys * base + ids[..., i:i + n]
            known = known & (ids[..., i:i + n] >= 0)
        return np.where(known, keys, -1)


def index_items(items: list[tuple[str, str]], window_words: int) -> Index:
    """Numbers words and collects the distinct windows of (item id, text); a shorter item is one window."""
    vocabulary: dict[bytes, int] = {}
    found: dict[int, dict[tuple[int, ...], set[str]]] = {}
    for name, text in items:
        ids = [vocabulary.setdefault(w, len(vocabulary)) for w in words_of(text)]
        size = min(window_words, len(ids))
        for i in range(len(ids) - size + 1 if ids else 0):
            found.setdefault(size, {}).setdefault(tuple(ids[i:i + size]), set()).add(name)
    return Index(vocabulary, {n: np.array(list(w), dtype=np.int64) for n, w in found.items()},
                 {n: [sorted(x) for x in w.values()] for n, w in found.items()})


def _shingle_words(index: Index, window: int, shingle_words: int) -> int:
    """Words of the shingles for a window length: few enough that their numbers fit 64 bits."""
    return min(window, shingle_words, int(62 // np.log2(len(index.vocabulary) + 2)))


def _numbered(texts: list[str], vocabulary: dict[bytes, int]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of texts: first and last text, the word numbers with -1 between texts, and each text's start."""
    get, ids, starts, first = vocabulary.get, [], [], 0
    for i, text in enumerate(texts):
        starts.append(len(ids))
        ids += [get(w, -1) for w in words_of(text)]
        ids.append(-1)
        if len(ids) >= CHUNK_WORDS or i == len(texts) - 1:
            yield first, i + 1, np.array(ids, dtype=np.int64), np.array([*starts, len(ids)])
            ids, starts, first = [], [], i + 1


def rare_prefixes(texts: DataFrame, index: Index, shingle_words: int) -> Index:
    """Indexes each window by the one of its shingles that all documents together have least often."""
    sizes = sorted({_shingle_words(index, n, shingle_words) for n in index.windows})
    known = {s: np.unique(np.concatenate([index.shingles(rows, s).ravel() for n, rows in index.windows.items()
                                          if _shingle_words(index, n, shingle_words) == s])) for s in sizes}
    shared = texts.sparkSession.sparkContext.broadcast((index, known))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, known = shared.value
        totals = {s: np.zeros(len(k), dtype=np.int64) for s, k in known.items()}
        for batch in batches:
            for _, _, ids, _ in _numbered(batch.text.tolist(), index.vocabulary):
                for s, k in known.items():
                    keys = index.shingles(ids, s)
                    keys = keys[keys >= 0]
                    at = np.minimum(np.searchsorted(k, keys), len(k) - 1)
                    totals[s] += np.bincount(at[k[at] == keys], minlength=len(k))
        for s, total in totals.items():
            seen = total > 0
            yield pd.DataFrame({"size": s, "shingle": known[s][seen], "n": total[seen]})

    rows = texts.mapInPandas(count, "size int, shingle long, n long").groupBy("size", "shingle").agg(F.sum("n").alias("n"))
    often = {s: np.zeros(len(k), dtype=np.int64) for s, k in known.items()}
    for size, part in rows.toPandas().groupby("size"):  # a row for each benchmark shingle at most
        often[size][np.searchsorted(known[size], part.shingle)] = part.n
    index.prefixes = {}
    for n, rows in index.windows.items():
        s = _shingle_words(index, n, shingle_words)
        keys = index.shingles(rows, s)
        at = often[s][np.searchsorted(known[s], keys)].argmin(axis=1)
        rarest = keys[np.arange(len(rows)), at]
        order = np.argsort(rarest, kind="stable")
        index.prefixes[n] = rarest[order], order, at[order]
    return index


def find_windows(index: Index, ids: np.ndarray, shingle_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Window length, start places and window numbers of all occurrences in a run of word numbers."""
    for n, (rarest, order, at) in index.prefixes.items():
        keys = index.shingles(ids, _shingle_words(index, n, shingle_words))
        places = np.flatnonzero(keys >= 0)
        lo, hi = np.searchsorted(rarest, keys[places], "left"), np.searchsorted(rarest, keys[places], "right")
        places, lo, many = places[hi > lo], lo[hi > lo], (hi - lo)[hi > lo]
        for i in range(0, len(places), 20_000):
            m = many[i:i + 20_000]
            nth = np.arange(m.sum()) - np.repeat(np.cumsum(m) - m, m) + np.repeat(lo[i:i + 20_000], m)
            start = np.repeat(places[i:i + 20_000], m) - at[nth]
            inside = (start >= 0) & (start + n <= len(ids))
            start, window = start[inside], order[nth[inside]]
            same = np.ones(len(start), dtype=bool)
            for k in range(n):
                same[same] = ids[start[same] + k] == index.windows[n][window[same], k]
            yield n, start[same], window[same]


STATE = "doc_id long, n_words long, n_hit long, items array<string>, hits binary, text string"


def _search(state: DataFrame, index: Index, shingle_words: int, last: bool) -> DataFrame:
    """Adds the hits (a bit for each word) and items of one benchmark block to those found before."""
    shared = state.sparkSession.sparkContext.broadcast(index)
    kept = STATE.split(", ")[:4 if last else 6]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = shared.value
        for batch in batches:
            before, items, counts = batch.hits.tolist(), [set(x) for x in batch["items"]], []
            hits = []
            for first, end, ids, starts in _numbered(batch.text.tolist(), index.vocabulary):
                change = np.zeros(len(ids) + 1, dtype=np.int64)
                for n, start, window in find_windows(index, ids, shingle_words):
                    np.add.at(change, start, 1)
                    np.add.at(change, start + n, -1)
                    doc = np.searchsorted(starts, start, "right") - 1
                    for d, w in set(zip(doc.tolist(), window.tolist())):
                        items[first + d].update(index.names[n][w])
                hit = np.cumsum(change[:-1]) > 0
                for d in range(end - first):
                    own = hit[starts[d]:starts[d + 1] - 1]
                    if before[first + d]:
                        own = own | np.unpackbits(np.frombuffer(before[first + d], np.uint8), count=len(own)).astype(bool)
                    counts.append((len(own), int(own.sum())))
                    hits.append(b"" if last or not own.any() else np.packbits(own).tobytes())
            out = batch.assign(items=[sorted(x) for x in items], hits=hits, n_words=[c[0] for c in counts],
                               n_hit=[c[1] for c in counts])
            yield out[[c.split()[0] for c in kept]]

    return state.mapInPandas(search, ", ".join(kept))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                       shingle_words: int = SHINGLE_WORDS, hit_share: int = HIT_SHARE) -> DataFrame:
    """doc_id, n_words, n_hit, items (ids, sorted as strings) and contaminated for each row of docs.

    A null text has no words.  Items without a text find nothing, and those
    without an id are left out; rows that repeat an id count as one item.
    Further columns of either table are ignored.

    The benchmark is searched for in blocks of bounded size, each with a pass
    over the documents; usually there is one.
    """
    named = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string").alias("item_id"), "text")
    blocks = 1 + (named.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    state = docs.selectExpr("cast(doc_id as long) doc_id", "0L n_words", "0L n_hit", "cast(array() as array<string>) items",
                            "cast('' as binary) hits", "coalesce(text, '') text")
    for block in range(blocks):
        items = named.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()  # about BLOCK_BYTES
        index = rare_prefixes(texts, index_items([tuple(x) for x in items], window_words), shingle_words)
        last = block == blocks - 1
        state = _search(state, index, shingle_words, last)
        if not last:
            state = materialize(state, "contamination")
    return state.withColumn("contaminated", (F.col("n_hit") > 0) & (hit_share * F.col("n_hit") >= F.col("n_words")))


def find_contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    found = find_contamination(spark.read.parquet(f"{folder}/documents.parquet"),
                               spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """docs without the contaminated rows, whether ids are null or repeated; all columns stay."""
    rows = number_rows(docs, "numbered-documents")
    found = find_contamination(rows.select(F.col("_row").alias("doc_id"), "text"), benchmark)
    dropped = materialize(found.where("contaminated").select(F.col("doc_id").alias("_row")), "contaminated")
    return rows.join(dropped, "_row", "left_anti").select(*docs.columns)
