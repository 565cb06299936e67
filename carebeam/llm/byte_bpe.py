"""Byte-level BPE: texts to token ids and back, from a file of ranked merges.

The merges run in Spark's higher-order functions.  A word is a string with one
character for each of its bytes, and a fold over it joins the two neighbours
with the lowest rank until no two of them make a token.  The ranks are a literal
table in the plan.

A fold costs far more than a look-up, and most words of a corpus are repeats.
So the distinct words are counted first, and the frequent ones are folded once
and sent to the workers as a table of bounded size.  The workers put a text
together from it.  Words that it lacks are merged by tiktoken, and long ones with
a heap.
"""

from __future__ import annotations

import base64
import heapq
import json
import re
import struct
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.llm.tokens import BYTE_LEVEL_SPLIT, tokenizer_path
from carebeam.session import materialize

#: Words in the table that workers hold, at most: about 20 MB in each.
FREQUENT_WORDS = 100_000
#: Further pieces of text that a worker remembers.
REMEMBERED = 100_000
#: Texts that a worker encodes or decodes before it hands them on.
ROWS_AT_ONCE = 500
#: Words that a task counts before it hands them on.
COUNTED_AT_ONCE = 100_000
#: Longer words are neither folded nor given to tiktoken, which both take time by the square of the length, nor remembered.
FOLDED_BYTES = 200
#: Buckets of the rank table; a power of two.
BUCKETS = 65_536
#: Stands for "these two make no token" and sorts after all ranks.
NO_MERGE = 1 << 62
#: The byte-level split always begins anew at a space before something else than white space.
WORD_START = re.compile(r" (?=\S)")


def read_ranks(path: str) -> dict[bytes, int]:
    """The ids of a .tiktoken file by their bytes; lower ids merge first."""
    with open(path, "rb") as f:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, f)}


@lru_cache(maxsize=1)
def split_pattern() -> str:
    """The byte-level split with letters, numbers and white space spelled out as tiktoken has them.

    Each library follows its own version of Unicode, so classes such as \\p{L}
    differ in newer scripts.
    """
    import tiktoken
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    one_byte = {bytes([i]): i for i in range(256)}

    def members(kind: str) -> str:
        library = tiktoken.Encoding(kind, pat_str=kind, mergeable_ranks=one_byte, special_tokens={})
        codes = np.array([ord(c) for c in library.decode(library.encode_ordinary(every))])
        runs = np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1)
        return "".join(f"\\U{r[0]:08x}-\\U{r[-1]:08x}" for r in runs)

    letters, numbers, spaces = members(r"\p{L}"), members(r"\p{N}"), members(r"\s")
    return (BYTE_LEVEL_SPLIT.replace(r"[^\s\p{L}\p{N}]", f"[^{spaces}{letters}{numbers}]").replace(r"\p{L}", f"[{letters}]")
            .replace(r"\p{N}", f"[{numbers}]").replace(r"\S", f"[^{spaces}]").replace(r"\s", f"[{spaces}]"))


def as_characters(word: bytes) -> str:
    """One character for each byte."""
    return word.decode("latin-1")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def rank_table(ranks: dict[bytes, int]) -> Column:
    """All ranks as a literal: small maps in buckets, as a look-up goes through a whole map."""
    buckets: list[dict[str, int]] = [{} for _ in range(BUCKETS)]
    for piece, rank in ranks.items():
        key = as_characters(piece)
        buckets[zlib.crc32(key.encode()) % BUCKETS][key] = rank
    return F.from_json(F.lit(json.dumps(buckets)), "array<map<string,int>>")


def encode_word(word: Column, table: Column) -> Column:
    """Token ids of one word, written as_characters, by the lowest rank first and then from the left.

    The state has a number for each part of the word: where the part starts in
    the low 16 bits, and above them the rank of joining it with the next part.
    The last number only marks the end.
    """
    def rank(piece: Column) -> Column:
        return F.element_at(F.get(table, F.crc32(piece.cast("binary")).bitwiseAND(BUCKETS - 1).cast("int")), piece)

    def start(part: Column) -> Column:
        return part.bitwiseAND(0xFFFF)

    def joint(at: Column, end: Column) -> Column:
        """The number of a part that with the next one reaches to `end`; null for a null end."""
        merged = F.shiftleft(rank(F.substr(word, at, end - at)).cast("long"), 16)
        return F.when(end.isNotNull(), F.coalesce(merged, F.lit(NO_MERGE)) + at)

    def merge(parts: Column, _: Column) -> Column:
        def join(i: Column) -> Column:
            """The part at i takes in the next one, and the part before it gets a new neighbour."""
            def renewed(part: Column, j: Column) -> Column:
                return (F.when((j < i - 1) | (j > i + 1), part)
                        .when(j == i - 1, joint(start(part), start(F.get(parts, i + 2))))
                        .when(j == i, F.coalesce(joint(start(part), start(F.get(parts, i + 3))), F.lit(NO_MERGE) + start(part))))
            return F.filter(F.transform(parts, renewed), lambda part: part.isNotNull())

        return _with(F.array_min(parts), lambda best: F.when(best >= NO_MERGE, parts).otherwise(
            _with((F.array_position(parts, best) - 1).cast("int"), join)))

    def ids(parts: Column) -> Column:
        return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda part, i: rank(
            F.substr(word, start(part), start(F.get(parts, i + 1)) - start(part))))

    size = F.length(word)
    single = F.transform(F.sequence(F.lit(1).cast("long"), size + 1),
                         lambda i: F.when(i < size, joint(i, i + 2)).otherwise(F.lit(NO_MERGE) + i))
    return F.when(rank(word).isNotNull(), F.array(rank(word))).otherwise(
        F.aggregate(F.sequence(F.lit(2), size), single, merge, ids))


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same ids for a long word, with a heap of possible merges."""
    size = len(word)
    end, before = list(range(1, size + 1)), list(range(-1, size - 1))
    heap: list[tuple[int, int, int]] = []

    def offer(start: int, stop: int) -> None:
        rank = ranks.get(word[start:stop])
        if rank is not None:
            heapq.heappush(heap, (rank, start, stop))

    for i in range(size - 1):
        offer(i, i + 2)
    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = end[start]
        if not middle or middle >= size or end[middle] != stop:
            continue  # one of the two is part of another merge by now
        end[start], end[middle] = stop, 0
        if stop < size:
            before[stop] = start
            offer(start, end[stop])
        if before[start] >= 0:
            offer(before[start], stop)
    out, at = [], 0
    while at < size:
        out.append(ranks[word[at:end[at]]])
        at = end[at]
    return out


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}i", *ids)


class Words:
    """What workers know: ranks, split pattern and the ids of frequent words."""

    def __init__(self, ranks: dict[bytes, int], frequent: pa.Table | None = None):
        self.ranks, self.frequent, self.pattern = ranks, frequent, split_pattern()

    def __getstate__(self) -> dict:
        return {k: v for k, v in vars(self).items() if k in ("ranks", "frequent", "pattern")}

    @cached_property
    def split(self) -> Callable[[str], list[str]]:
        return re.compile(self.pattern).findall

    @cached_property
    def whole(self) -> Callable[[str], list[int]]:
        """Token ids of a text that is one word, whatever is in it."""
        import tiktoken
        return tiktoken.Encoding("words", pat_str="(?s:.+)", mergeable_ranks=self.ranks, special_tokens={}).encode_ordinary

    @cached_property
    def known(self) -> dict[str, bytes]:
        """Ids of words, four bytes each: those that are tokens themselves, and the frequent ones."""
        table = {}
        for piece, rank in self.ranks.items():
            try:
                table[piece.decode()] = _packed([rank])
            except UnicodeDecodeError:  # a part of a character is no word
                pass
        for batch in self.frequent.to_batches() if self.frequent is not None else []:
            ids = batch.column("ids")
            packed, ends = ids.flatten().to_numpy().astype("<i4").tobytes(), np.diff(ids.offsets.to_numpy()).cumsum() * 4
            table.update(zip(batch.column("word").to_pylist(), (packed[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist()))))
        return table

    @cached_property
    def met(self) -> dict[str, bytes]:
        """Ids of what the worker has met between two word starts, by its text without the leading space."""
        return {}

    def merge(self, word: str) -> bytes:
        """The ids of a word that the table lacks, four bytes each."""
        return _packed(self.whole(word) if len(word) <= FOLDED_BYTES else merge_long(word.encode(), self.ranks))

    def look_up(self, text: str) -> bytes:
        """The ids of the text's words, four bytes each."""
        known = self.known
        return b"".join([known.get(word) or self.merge(word) for word in self.split(text)])

    def encode(self, text: str) -> bytes:
        """The same for a whole text, remembering what stands between two word starts."""
        head, *rest = WORD_START.split(text)
        met = self.met
        if len(met) > REMEMBERED:
            met.clear()
        out = [self.look_up(head)]
        for piece in rest:
            ids = met.get(piece)
            if ids is None:
                ids = self.look_up(" " + piece)
                if len(piece) <= FOLDED_BYTES:
                    met[piece] = ids
            out.append(ids)
        return b"".join(out)


def count_words(texts: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """word and n for all words of the texts that are not tokens themselves; very long ones are left out.

    A text's first word counts as if a space stood before it, like all others.
    """
    words = texts.sparkSession.sparkContext.broadcast(Words(ranks))

    def handed_on(pieces: Counter) -> pa.RecordBatch:
        split, known, total = words.value.split, words.value.known, Counter()
        for piece, n in pieces.items():
            for word in split(" " + piece):
                if word not in known and len(word) <= FOLDED_BYTES // 4:  # a character has four bytes at most
                    total[word] += n
        return pa.RecordBatch.from_pydict({"word": pa.array(total.keys(), pa.string()), "n": pa.array(total.values(), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: Counter = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                pieces.update(WORD_START.split(text))
                if len(pieces) > COUNTED_AT_ONCE:
                    yield handed_on(pieces)
                    pieces.clear()
        yield handed_on(pieces)

    return texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(texts: DataFrame, ranks: dict[bytes, int], limit: int = FREQUENT_WORDS) -> pa.Table:
    """word and ids of the most frequent words, `limit` at most.  Which words these are changes no result."""
    counts = materialize(count_words(texts, ranks).withColumn("size", F.floor(F.log2("n") * 8)), "word-counts")
    least, total = 0, 0
    for row in counts.groupBy("size").count().orderBy(F.desc("size")).collect():  # eight rows for each power of two
        total += row["count"]
        if total > limit:
            least = row["size"] + 1
            break
    characters = F.decode(F.encode("word", "UTF-8"), "ISO-8859-1")
    return counts.where(F.col("size") >= least).select(
        "word", _with(rank_table(ranks), lambda table: encode_word(characters, table)).alias("ids")).toArrow()


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], limit: int = FREQUENT_WORDS) -> DataFrame:
    """doc_id and ids (an array) of every row's whole text.

    Strings that other encoders treat as special tokens are ordinary text.  A
    null text counts as empty and has no ids.  Repeated rows are encoded each;
    further columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    words = texts.sparkSession.sparkContext.broadcast(Words(ranks, frequent_words(texts, ranks, limit)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                some = batch.slice(at, ROWS_AT_ONCE)
                packed = [words.value.encode(text) for text in some.column("text").to_pylist()]
                ends = np.cumsum([0, *(len(ids) // 4 for ids in packed)])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), dtype="<i4")))
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), ids], names=["doc_id", "ids"])

    return texts.mapInArrow(encode, "doc_id long, ids array<int>")


def decode_batches(batches: Iterator[pa.RecordBatch], pieces: list[bytes]) -> Iterator[pa.RecordBatch]:
    """doc_id, packed and decoded from doc_id and ids, few rows at a time, as a worker holds each text several times over."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            some = batch.slice(at, ROWS_AT_ONCE)
            ids = [row.values.to_numpy() for row in some.column("ids")]
            yield pa.RecordBatch.from_arrays([some.column("doc_id"), pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
                                              pa.array([b"".join(map(pieces.__getitem__, i.tolist())) for i in ids], pa.binary())],
                                             names=["doc_id", "packed", "decoded"])


def decode_texts(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id, packed (the ids as little-endian 32-bit numbers) and decoded (the text's bytes) from doc_id and ids."""
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)
    return encoded.select("doc_id", "ids").mapInArrow(lambda batches: decode_batches(batches, shared.value),
                                                      "doc_id long, packed binary, decoded binary")


def round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents' ids and of the bytes that they decode to."""
    ranks = read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    back = decode_texts(encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), ranks), ranks)
    return back.select("doc_id", (F.octet_length("packed") / 4).cast("long").alias("n_tokens"),
                       F.sha2("packed", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
