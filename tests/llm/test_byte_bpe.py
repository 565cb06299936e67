"""Byte-level BPE against the tiktoken library, on texts made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from carebeam.llm import byte_bpe
from carebeam.llm.tokens import BYTE_LEVEL_SPLIT, tokenizer_path

TEXTS = [None, "", " ", "   ", "\n\n", "a", "don't  stop\t now \n", " 's it's 'S", "漢字 かな 한국어 ไทย 😀 x\x85y", "é́ Ᲊ꟝ \U0001e5d0 x²Ⅷ",
         "<|endoftext|> in a text", "x" * 5000, "ab" * 150, "word " * 3000, " " * 3000 + "end", "\x1c \x1fa", "same here", "same here"]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("plain", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("limit", [byte_bpe.FREQUENT_WORDS, 50, 0])
def test_ids_equal_the_library_and_decode_exactly(spark, ranks, library, limit):
    pick = random.Random(limit)
    signs = ["a", "th", " ", "  ", "\n", "'s", "é", "²", "\t", "ing ", "　", "zq", "字", "7", "%%", " the"]
    texts = TEXTS + ["".join(pick.choices(signs, k=pick.randint(1, 30))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    encoded = byte_bpe.encode_texts(docs, ranks, limit).cache()
    for r in encoded.collect():
        assert r["ids"] == library.encode_ordinary(texts[r["doc_id"]] or ""), repr(texts[r["doc_id"]])
    back = {r["doc_id"]: r for r in byte_bpe.decode_texts(encoded, ranks).collect()}
    assert len(back) == len(texts)
    assert all(bytes(back[i]["decoded"]) == (t or "").encode() for i, t in enumerate(texts))
    assert byte_bpe.encode_texts(docs.limit(0), ranks).count() == 0


def test_long_words(ranks, library):
    pick = random.Random(5)
    for size in (1, 2, 3, 300, 4000):
        for letters in ("a", "thine", "漢字é"):
            word = "".join(pick.choices(letters, k=size))
            if word.encode() not in ranks:
                assert byte_bpe.merge_long(word.encode(), ranks) == library.encode_ordinary(word)


def test_words_on_both_sides_of_the_length_limit(ranks, library):
    words = byte_bpe.Words(ranks)
    for size in (2, 9, byte_bpe.FOLDED_BYTES, byte_bpe.FOLDED_BYTES + 1):
        for letters in ("thinezq", "漢字é"):
            word = "".join(random.Random(size).choices(letters, k=size))
            assert np.frombuffer(words.merge(word), "<i4").tolist() == library.encode_ordinary(word)


def test_decoding_hands_on_few_rows_at_a_time():
    rows = 2 * byte_bpe.ROWS_AT_ONCE + 1
    batch = pa.RecordBatch.from_pydict({"doc_id": range(rows), "ids": pa.array([[i % 2, 1] for i in range(rows)], pa.list_(pa.int32()))})
    parts = list(byte_bpe.decode_batches(iter([batch]), [b"a", b"b"]))
    assert [part.num_rows for part in parts] == [byte_bpe.ROWS_AT_ONCE, byte_bpe.ROWS_AT_ONCE, 1]
    assert [text for part in parts for text in part.column("decoded").to_pylist()] == [b"bb" if i % 2 else b"ab" for i in range(rows)]


def test_very_long_white_space(spark, ranks):
    text = "a" + "\n" * 1_200_000 + "b"  # more than the library's own split can take
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = byte_bpe.decode_texts(byte_bpe.encode_texts(docs, ranks), ranks).first()
    assert bytes(row["decoded"]).decode() == text
