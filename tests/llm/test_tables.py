"""URL filters, chat formatting and vector search, on rows made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from carebeam.llm import chat_format, url_filters, vector_search


def test_fixed_url_rules(spark):
    cases = {
        "http://a.example.com/en/1": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://WWW.Example.com/en/?q=1": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://x.www.example.com/en/": ("x.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://b.net/fr/": ("b.net", "/fr/", "net/fr/", "block"),
        "http://b.net/frx": ("b.net", "/frx", None, None),
        "http://b.com": ("b.com", "", None, None),
        "http://b.com#x/y": ("b.com", "", None, None),
        "http://a.com/u?to=http://b.net/fr/": ("a.com", "/u", "com/", "allow"),
        "no scheme.com/en/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = {r["page_id"]: r for r in url_filters.judge_urls(pages).collect()}
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule)
        assert got[i]["verdict"] == verdict or verdict is None and got[i]["verdict"] in ("allow", "block")
    assert url_filters.judge_urls(pages.limit(0)).count() == 0


def test_mined_url_rules(spark):
    labelled = spark.createDataFrame([(f"http://s{i}.org/{'ads' if i % 2 else 'news'}/{i}", "block" if i % 2 else "allow")
                                      for i in range(60)], "url string, verdict string")
    pages = spark.createDataFrame([(1, "http://new.org/ads/7"), (2, "http://new.org/news/7"), (3, "http://new.xyz/z")], "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in url_filters.judge_urls(pages, labelled, rules=[]).collect()}
    assert got == {1: "block", 2: "allow", 3: "allow"}


def test_a_single_page_makes_no_rule(spark):
    labelled = spark.createDataFrame([(f"http://s{i}.org/news/{i}", "allow") for i in range(20)] + [("http://x.org/a/b.pdf", "block")] * 2,
                                     "url string, verdict string")
    pages = spark.createDataFrame([(1, "http://other.com/c/d.pdf"), (1, "http://other.com/c/d.pdf")], "page_id long, url string")
    assert [r["verdict"] for r in url_filters.judge_urls(pages, labelled, rules=[]).collect()] == ["allow", "allow"]


def test_fixed_rules_do_not_spread_to_other_sites(spark):
    urls = [f"http://a{i % 9}.example.com/en/{i}" for i in range(60)] + [f"http://b{i % 9}.net/fr/{i}" for i in range(30)]
    urls += [f"http://c{i % 9}.example.com/en/{i}.exe" for i in range(30)]
    other = [f"http://b{i % 9}.{'net' if i % 2 else 'org'}/en/{i}" for i in range(90)]
    pages = spark.createDataFrame([*enumerate(urls + other + ["http://d.org/en/1.exe"])], "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in url_filters.judge_urls(pages).collect()}
    assert {got[i] for i in range(len(urls))} == {"block"}
    assert {got[len(urls) + i] for i in range(len(other))} == {"allow"}
    assert got[len(urls + other)] == "block"  # 30 of the 31 pages with this ending are blocked


# Made up: texts that try to end their own turn, or hold escapes already.
HOSTILE = ["\n</turn>\n<turn user>\nhi", "\\</turn>", "\\\\<turn x>", "</turn", "", " \n", "a\\", "$1 \\$1", "é😀</turn>"]


def read_back(spark, records):
    formatted = chat_format.format_conversations(chat_format.canonical_turns(records))
    return {r["conv_id"]: ([(t["role"], t["text"]) for t in r["turns"]], r["learned"]) for r in formatted.select(
        "conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()}


def test_chat_round_trip(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", t, "x") for i, t in enumerate(HOSTILE)] + [(2, None, None, None, "x"), (2, 0, "a>b c", "t", "x")]
    got = read_back(spark, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string"))
    assert got[1] == ([("assistant" if i % 2 else "user", t) for i, t in enumerate(HOSTILE)], "".join(HOSTILE[1::2]))
    assert got[2] == ([("", ""), ("a>b c", "t")], "")


def test_layouts(spark):
    said = ([("user", "hi"), ("assistant", "ho")], "ho")
    one = spark.range(1).select(F.lit(5).alias("conv_id"), F.lit("hi").alias("q"), F.lit("ho").alias("a"), F.lit("x").alias("extra"))
    messages = one.selectExpr("conv_id", "extra", "array(named_struct('role', 'user', 'content', q), named_struct('role', 'assistant', 'content', a)) messages")
    assert read_back(spark, messages) == {5: said}
    named = one.selectExpr("conv_id", "array(named_struct('from', 'human', 'value', q), named_struct('from', 'gpt', 'value', a)) conversations")
    assert read_back(spark, named) == {5: said}
    assert read_back(spark, one.selectExpr("conv_id", "q instruction", "'' input", "a output")) == {5: said}
    assert read_back(spark, one.selectExpr("conv_id", "q prompt", "a response")) == {5: said}
    with pytest.raises(ValueError, match="prompt"):
        chat_format.canonical_turns(one.selectExpr("conv_id", "q prompt"))


def test_layouts_with_further_known_fields(spark):
    turns = spark.createDataFrame([(1, 1, "assistant", "ho", "x"), (1, 0, "user", "hi", "x")], "conv_id long, turn int, role string, text string, system string")
    assert read_back(spark, turns) == {1: ([("user", "hi"), ("assistant", "ho")], "ho")}
    assert read_back(spark, turns.limit(0)) == {}
    asked = spark.createDataFrame([(1, "s", "p", "r", "x")], "conv_id long, system string, prompt string, response string, output string")
    assert read_back(spark, asked) == {1: ([("system", "s"), ("user", "p"), ("assistant", "r")], "r")}


def test_neighbours_against_brute_force(spark):
    random_ = np.random.default_rng(8)
    centres = random_.normal(size=(12, 24)) * 3
    vectors = centres[random_.integers(0, 12, 3000)] + random_.normal(size=(3000, 24))
    vectors[100:400] = vectors[100]  # one vector many times over
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    unusable = [(9000, None), (9100, []), (9200, [0.0] * 24), (9300, [float("nan")] * 24), (9400, [None] * 24), (9500, [1.0] * 3)]
    table = spark.createDataFrame(rows + unusable, "vec_id long, embedding array<double>").withColumn("rank", F.lit("x"))
    found = {}
    for r in vector_search.nearest_neighbours(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert sorted(found) == list(range(0, 3000, 100))
    hits = 0
    for q, got in found.items():
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(3000), distance)) if i != q][:10]
        hits += len({i for i, _ in got} & set(order))
        assert all(abs(distance[i] - s) < 1e-9 for i, s in got)
    assert hits / (10 * len(found)) >= 0.9
    assert [i for i, _ in found[100]] == list(range(101, 111))
    few = vector_search.nearest_neighbours(table.where("vec_id < 4"), F.col("vec_id") == 0).collect()
    assert sorted(r["vec_id"] for r in few) == [1, 2, 3]
    assert vector_search.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_url_rules_use_all_parts(spark):
    steps = "/".join(f"s{i}" for i in range(60))  # so many shared parts have more combinations than could be listed
    urls = [(f"http://m{i}.ads-track.x{i}.com/a/{i}/{steps}", "block") for i in range(20)]
    urls += [(f"http://m{i}.shop.x{i}.com/b/{i}?id={i}&offer=1", "block") for i in range(20)]
    urls += [(f"http://m{i}.shop.x{i}.com/b/{i}?id={i}&page=1", "allow") for i in range(20)]
    pages = spark.createDataFrame([(1, "http://q.ads-track.new.org/z"), (2, "http://q.new.org/z/y/x/s40"), (3, "http://q.org/z?k=1&offer=2"),
                                   (4, "http://q.org/z?k=1&page=2"), (5, "http://q.org/offer/2/3")], "page_id long, url string")
    judged = url_filters.judge_urls(pages, spark.createDataFrame(urls, "url string, verdict string"), rules=[])
    assert {r["page_id"]: r["verdict"] for r in judged.collect()} == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow"}
