"""Text operators against plain versions, on rows made up for the tests."""

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from carebeam.llm import decontamination, line_dedup, packing, quality, simhash, token_counts, toxicity
from carebeam.llm.tokens import TextEncoder, tokenizer_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, fp string, rule string"
ODD_TEXTS = [None, "", "   ", "\n\n", "a", "word " * 3000, "É ß 漢字 😀\u00a0x\x85y", "tab\tand  two  spaces ", "<|endoftext|> in a text",
             "x" * 5000, "same text here now", "same text here now"]


def docs(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, None, source, None, "x", "y", "z") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_path("byte_bpe_50k.json")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library(spark, name):
    path = tokenizer_path(name)
    library = TextEncoder(path).slow
    pick = random.Random(1)
    texts = ODD_TEXTS + ["".join(pick.choice(["a", " ", "  ", "\n", "'s", "é", "²", "\t", "ing ", "\u3000", "<|endoftext|>"])
                                 for _ in range(pick.randint(1, 15))) for _ in range(300)]
    got = {r["doc_id"]: r for r in token_counts.count_tokens(docs(spark, texts), path).collect()}
    for i, t in enumerate(texts):
        n = len(library(t or ""))
        assert (got[i]["n_tokens"], got[i]["n_bytes"], got[i]["over_limit"]) == (n, len((t or "").encode()), n > 512), repr(t)
    assert token_counts.count_tokens(docs(spark, texts).limit(0), path).count() == 0


def test_token_counts_of_very_long_white_space(spark, tokenizer):
    texts = ["word" + "\n" * 1_200_000 + "end", "a b" + "\n" * 20_000 + " c", " " * 1_200_000]
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs(spark, texts), tokenizer).collect()}
    assert got == {i: len(TextEncoder(tokenizer).slow(t)) for i, t in enumerate(texts)}


def test_packing_round_trip(spark, tokenizer):
    pick = random.Random(2)
    texts = ODD_TEXTS + [" ".join(pick.choices("one two three four".split(), k=pick.randint(0, 60))) for _ in range(200)]
    pieces = packing.cut_documents(docs(spark, texts), tokenizer, 64).cache()
    placed = packing.pack_pieces(pieces, 64).cache()
    assert placed.count() == pieces.count()
    whole, sequences = defaultdict(dict), defaultdict(list)
    for r in placed.collect():
        whole[r["doc_id"]][r["start"]] = r["ids"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"], bytes(r["ids"])))
    library = TextEncoder(tokenizer).slow
    for i, t in enumerate(texts):
        ids = b"".join(bytes(v) for _, v in sorted(whole[i].items()))
        assert np.frombuffer(ids, "<u4").tolist() == [*library(t or ""), 0]
    for parts in sequences.values():
        at = 0
        for offset, length, _ in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    total = sum(n for parts in sequences.values() for _, n, _ in parts)
    assert len(sequences) <= 1.03 * total / 64 + 1
    for r in packing.assemble_sequences(placed).collect():
        assert bytes(r["ids"]) == b"".join(ids for _, _, ids in sorted(sequences[r["sequence_id"]]))
    assert packing.pack_pieces(pieces.limit(0), 64).count() == 0


def test_packed_sequences_hold_every_token(spark, tokenizer):
    texts = ODD_TEXTS + ["one two three " * n for n in range(40)]
    found = defaultdict(dict)
    for r in packing.pack_sequences(docs(spark, texts), tokenizer, 64, id_bytes=2).collect():
        ids = np.frombuffer(bytes(r["ids"]), "<u2").tolist()
        assert len(ids) == r["length"] == sum(p["length"] for p in r["pieces"]) <= 64
        for p in r["pieces"]:
            found[p["doc_id"]][p["start"]] = ids[p["offset"]:p["offset"] + p["length"]]
    library = TextEncoder(tokenizer).slow
    assert {i: sum((part for _, part in sorted(parts.items())), []) for i, parts in found.items()} == {
        i: [*library(t or ""), 0] for i, t in enumerate(texts)}


def test_near_duplicates_equal_brute_force(spark):
    pick = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = list(ODD_TEXTS)
    for _ in range(12):
        base = pick.choices(words, k=150)
        for _ in range(6):
            copy = list(base)
            copy[pick.randrange(150)] = pick.choice(words)
            texts.append(" ".join(copy))
    prints = [simhash.fingerprint(t or "") for t in texts]
    root = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i in range(len(texts)):
            for j in range(i):
                if bin((prints[i] ^ prints[j]) & (2**64 - 1)).count("1") <= 2 and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    table = docs(spark, texts)
    assert {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(table).collect()} == dict(enumerate(root))
    kept = simhash.drop_near_duplicates(table.union(table.limit(3)))
    assert kept.columns == table.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(root))
    assert simhash.near_duplicates(table.limit(0)).count() == 0


# One list of words for each text, so that different texts are far apart.
OWN = [" ".join(f"{w}{i}" for i in range(40)) for w in "abcdef"]


def odd_ids(spark):
    """Rows whose ids are null or stand on several texts."""
    ids = [(None, 0), (None, 1), (None, 1), (7, 2), (7, 3), (8, 3), (3, 4), (None, 4), (7, 5)]
    return spark.createDataFrame([(i, OWN[t]) for i, t in ids], "doc_id long, text string")


def test_near_duplicate_groups_of_rows_without_ids(spark):
    same, alone = "one two three four five six", "red green blue black white grey"
    table = spark.createDataFrame([(None, same), (5, same), (9, same), (None, alone), (0, "")], "doc_id long, text string")
    found = simhash.near_duplicates(table).collect()
    assert sorted((str(r["doc_id"]), str(r["component_id"])) for r in found) == [
        ("0", "0"), ("5", "5"), ("9", "5"), ("None", "5"), ("None", "None")]


def test_dropped_duplicates_are_not_broadcast(spark):
    docs = spark.createDataFrame([(1, "one text"), (2, "one text"), (3, "quite another")], "doc_id long, text string")
    plan = simhash.drop_near_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
    top = next(line for line in plan.splitlines() if "Join" in line)
    assert "SortMergeJoin" in top and "LeftAnti" in top


def test_near_duplicates_with_null_and_repeated_ids(spark):
    kept = sorted((r["text"], r["doc_id"]) for r in simhash.drop_near_duplicates(odd_ids(spark)).collect())
    assert kept == list(zip(OWN, [None, None, 7, 7, 3, 7]))


def test_contamination_with_null_and_repeated_ids(spark):
    table, benchmark = odd_ids(spark), spark.createDataFrame([(1, OWN[1]), (2, OWN[3])], "item_id long, text string")
    clean = decontamination.drop_contaminated(table, benchmark).collect()
    assert sorted(map(str, clean)) == sorted(str(r) for r in table.collect() if r["text"] not in (OWN[1], OWN[3]))


def test_contamination_equals_brute_force(spark):
    pick = random.Random(4)
    some = lambda n: [pick.choice("abcdefgh") + pick.choice("xyz") for _ in range(n)]
    items = [(i, " ".join(some(pick.choice([2, 5, 13, 20])))) for i in range(30)] + [(3, "ax ay"), (40, None), (41, ""), (None, "ax")]
    texts = list(ODD_TEXTS)
    for _ in range(80):
        texts.append(", ".join(some(pick.randint(0, 40)) + pick.choice(items[:30])[1].upper().split() + some(pick.randint(0, 40))))
    windows = defaultdict(set)
    for name, text in items:
        words = [w.decode() for w in decontamination.words_of(text or "")] if name is not None else []
        n = min(13, len(words))
        for i in range(len(words) - n + 1 if words else 0):
            windows[tuple(words[i:i + n])].add(str(name))
    table, benchmark = docs(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    for block in (decontamination.BLOCK_BYTES, 400):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(decontamination, "BLOCK_BYTES", block)
            got = {r["doc_id"]: r for r in decontamination.find_contamination(table, benchmark).collect()}
        for i, text in enumerate(texts):
            words, hit, found = [w.decode() for w in decontamination.words_of(text or "")], set(), set()
            for w, names in windows.items():
                for k in range(len(words) - len(w) + 1):
                    if tuple(words[k:k + len(w)]) == w:
                        hit.update(range(k, k + len(w)))
                        found |= names
            assert (got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) == (len(words), len(hit), sorted(found))
            assert got[i]["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(words))
    assert decontamination.find_contamination(table, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.drop_contaminated(table.limit(0), benchmark).columns == table.columns


def test_boilerplate_is_judged_by_site(spark):
    own = [f"page {i}\n  Imprint \nmore {i}\n" for i in range(10)]
    rows = [(i, t, None, "a", 1, "", "", "") for i, t in enumerate(own)]
    rows += [(20 + i, f"other {i}" + ("\nImprint" if i == 0 else ""), None, "b", 1, "", "", "") for i in range(30)]
    rows += [(60 + i, "one text\nstored often", None, "b", 1, "", "", "") for i in range(30)]  # copies count once
    rows += [(100, "Imprint", None, "a", 1, "", "", ""), (101, None, None, "a", 1, "", "", ""), (102, "", None, None, 1, "", "", "")]
    table = spark.createDataFrame(rows, DOCS)
    got = {r["doc_id"]: r for r in line_dedup.drop_boilerplate(table).collect()}
    assert len(got) == len(rows)
    assert got[3]["text"] == "page 3\nmore 3\n" and got[3]["n_chars"] == len("page 3\nmore 3\n")
    assert got[20]["text"] == "other 0\nImprint" and got[70]["text"] == "one text\nstored often"
    assert got[100]["text"] == "Imprint" and got[101]["text"] is None and got[102]["text"] == ""
    assert line_dedup.drop_boilerplate(table.limit(0)).columns == table.columns


def test_notes_on_few_pages_of_a_large_site_go(spark):
    note = "All rights reserved."
    texts = [f"page {i}" + (f"\n{note}" if i % 125 == 0 else "\nsaid twice" if i in (1, 2) else "") for i in range(1000)]
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate(docs(spark, texts)).collect()}
    assert got == {i: t.replace(f"\n{note}", "") for i, t in enumerate(texts)}


def held_out_accuracy(scored, truth, folds, fold):
    rows = [r for r in scored.collect() if zlib.crc32(str(r["doc_id"]).encode()) % folds == fold]
    return sum(r["predicted"] == truth[r["doc_id"]] for r in rows) / len(rows)


def test_quality_on_held_out_rows(spark):
    pick = random.Random(5)
    prose = lambda: " ".join(pick.choices("this that calm river went over wide fields and hills".split(), k=pick.randint(5, 200))) + "."
    texts = [prose() if i % 4 else prose().upper().replace(" ", "!! ") for i in range(400)]
    truth = {i: int(i % 4 > 0) for i in range(400)}
    labels = spark.createDataFrame([*truth.items(), (9999, 1), (1, None)], "doc_id long, label int")
    table = docs(spark, texts)
    scored = quality.score_quality(table, labels.where(~quality.held_out(5, 0)))
    assert held_out_accuracy(scored, truth, 5, 0) > 0.97
    kept = quality.keep_good(table, labels)
    assert kept.columns == table.columns and abs(kept.count() - 300) < 8
    odd = quality.score_quality(docs(spark, ODD_TEXTS), labels.limit(0)).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r["score"] <= 1 for r in odd)
    assert quality.score_quality(table.limit(0), labels).count() == 0


def test_toxicity_on_held_out_rows(spark):
    pick = random.Random(6)
    # Made up: harmless filler, with a few invented insults in the toxic rows.
    def text(toxic):
        words = pick.choices([f"word{i}" for i in range(300)], k=60)
        for at in range(0, 45, 15) if toxic else ():
            words[at + pick.randrange(15)] = pick.choice(["blorg", "snarf", "gribble"])
        return " ".join(words)
    truth = {i: int(i % 5 == 0) for i in range(600)}
    labels = spark.createDataFrame([*truth.items()], "doc_id long, label int")
    scored = toxicity.score_toxicity(docs(spark, [text(truth[i]) for i in truth]), labels.where(~quality.held_out(3, 1)))
    assert held_out_accuracy(scored, truth, 3, 1) > 0.95
    # Made up as well: no labelled text holds a threat, so these are judged by the grammar alone.
    threats = ["word1 i will kill you word2", "word1 he said i will kill you", "word1 i will never kill you", "word3 word4", "word1 word2"]
    learned = docs(spark, [text(truth[i]) for i in truth]).unionByName(docs(spark, threats).withColumn("doc_id", F.col("doc_id") + 1000))
    judged = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(learned, labels).where("doc_id >= 1000").collect()}
    assert (judged[1000], judged[1001], judged[1002], judged[1004]) == (1, 0, 0, 0)
    assert toxicity.score_toxicity(docs(spark, []), labels).count() == 0
    odd = toxicity.score_toxicity(docs(spark, ODD_TEXTS), labels.limit(0)).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r["score"] <= 1 for r in odd)


def test_grammar_reads_clauses():
    classes = toxicity.word_classes(["blorg"])
    marks = lambda t: {m for m, x in zip(toxicity.MARKS, toxicity.clause_marks(t, classes)) if x}
    assert marks("you blorg") == {"aimed"}
    assert marks("a blorg came by") == {"insult"}
    assert marks("that is not a blorg") == {"negated"}
    assert marks("she said the man was a blorg") == {"reported"}
    assert marks("she said so. a blorg") == {"insult"}
    assert marks("nothing here") == set()
    assert marks("a blorg, you") == {"insult", "aimed"}
    assert marks("a blorg came by. you") == {"insult"}
    assert marks("i will kill you") == {"threat", "threatened"}
    assert marks("you i will hurt") == {"threatened"}
    assert marks("i will never kill you") == {"negated"}
    assert marks("he wrote i will kill you") == {"reported"}


def test_fingerprint_hashes_shingles():
    import xxhash
    one = xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash.fingerprint(" Two\tWORDS ") & (2**64 - 1) == one
    assert hashlib.sha256(b"").hexdigest() and simhash.fingerprint("") == 0
