"""Boilerplate lines, judged by how much of their own site repeats them.

A line that many of a site's pages carry is navigation, a licence note or a
footer, however rare it is elsewhere.  Lines are counted once for
each different page text, so a page that was stored many times does not turn
its own content into boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.session import materialize

#: Share of a site's different pages above which a line is boilerplate.  A licence note is mostly on 0.3 to 1.3 %
#: of them, as a site has several; a line of ordinary text is seldom on more than 0.2 %.
MAX_PAGE_SHARE = 0.003
#: Different pages that must hold a line before its share means anything: two may be copies of each other.
MIN_PAGES = 3


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_key(line: Column) -> Column:
    """96 bits of a line without the blanks around it; null for a blank line."""
    line = F.btrim(line, F.lit(" \t\r\f\v"))
    return F.when(line != "", F.struct(F.xxhash64(line).alias("h"), F.hash(line).alias("g")))


def boilerplate_lines(docs: DataFrame, site: str = "source", max_page_share: float = MAX_PAGE_SHARE,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """One row for each site that has boilerplate: _site and _drop, the keys of those lines.

    A site has at most (lines on an average page) / max_page_share of them, so
    the arrays stay within a few thousand keys however large the site is.
    """
    pages = docs.select(F.coalesce(F.col(site).cast("string"), F.lit("")).alias("_site"), F.xxhash64("text").alias("page"), "text")
    totals = pages.groupBy("_site", "page").count().groupBy("_site").agg(F.count("*").alias("pages"))
    lines = pages.select("_site", "page", F.explode(F.transform(_lines(F.col("text")), _line_key)).alias("line"))
    shares = (lines.where("line is not null").groupBy("_site", "line", "page").agg(F.lit(1).alias("one"))
              .groupBy("_site", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages))
    common = shares.join(totals, "_site").where(F.col("n") > max_page_share * F.col("pages"))
    return common.groupBy("_site").agg(F.collect_set("line").alias("_drop"))


def drop_boilerplate(docs: DataFrame, site: str = "source", max_page_share: float = MAX_PAGE_SHARE,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """docs with boilerplate lines taken out of text; n_chars, where present, follows.

    Other lines, blank ones included, keep their order.  Every row stays, and a
    page of nothing but boilerplate keeps its text: whether to drop whole
    documents is for others to decide.  A null text stays null, and a null site
    counts as a site of its own.
    """
    rules = materialize(boilerplate_lines(docs, site, max_page_share, min_pages), "boilerplate")
    joined = docs.join(rules, F.coalesce(docs[site].cast("string"), F.lit("")) == rules["_site"], "left")
    kept = F.array_join(F.filter(_lines(F.col("text")),
                                 lambda line: ~F.coalesce(F.array_contains(F.col("_drop"), _line_key(line)), F.lit(False))), "\n")
    cleaned = joined.withColumn("_kept", F.when(F.col("_drop").isNotNull(), kept))
    cleaned = cleaned.withColumn("text", F.when(F.btrim("_kept", F.lit(" \t\r\n\f\v")) != "", F.col("_kept")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def drop_boilerplate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that their source repeats on many pages."""
    return drop_boilerplate(spark.read.parquet(f"{folder}/documents.parquet"))
