"""Allow or block pages by their URL.

Fixed rules name a domain and a path; the longest that fits decides.  For the
rest, combinations of URL tokens that go with blocked or allowed pages are
mined from labelled URLs with FP-growth and matched through an inverted index:
each combination is filed under its rarest token, and only URLs that hold that
token are compared with it.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.session import materialize

#: (host, path, verdict): a rule fits the host and its subdomains, where the path starts so.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
MIN_SUPPORT = 0.002
#: Pages that must hold a combination together with its verdict.
MIN_PAGES = 10
MIN_CONFIDENCE = 0.8
LABEL = "verdict="
#: Begins the tokens of inner host labels, of path steps after the second and of query names after the first.
DEEPER = "deeper "


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def host_of(url: Column) -> Column:
    """From the first :// up to a slash, question mark, hash or the end, with A-Z in lower case; else empty."""
    return F.translate(_part(url, 1), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """From the host up to a question mark, hash or the end; else empty."""
    return _part(url, 2)


def fixed_rule(host: Column, path: Column, rules: list[tuple[str, str, str]], verdict: bool = False) -> Column:
    """The longest rule that fits, written host and path, or its verdict; null where none fits."""
    fits = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p), F.lit(v if verdict else h + p))
            for h, p, v in sorted(rules, key=lambda r: -len(r[0] + r[1]))]
    return F.coalesce(*fits) if fits else F.lit(None).cast("string")


def _named(name: str, value: Column) -> Column:
    return F.when(value != "", F.concat(F.lit(f"{name}="), value))


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """What a URL is made of: eight tokens at most for its main places, and DEEPER ones for all other parts."""
    labels, steps = F.split(host, r"\."), F.split(path, "/")
    names = F.transform(F.split(F.regexp_extract(url, r"\?([^#]*)", 1), "&"), lambda pair: F.substring_index(pair, "=", 1))
    plain = lambda step: F.regexp_replace(step, r"\d+", "0")
    main = F.array(
        _named("top", F.try_element_at(labels, F.lit(-1))),
        _named("domain", F.substring_index(host, ".", -2)),
        _named("first", F.try_element_at(labels, F.lit(1))),
        _named("host", host),
        _named("step1", F.try_element_at(steps, F.lit(2))),
        _named("step2", plain(F.try_element_at(steps, F.lit(3)))),
        _named("ending", F.regexp_extract(path, r"\.([A-Za-z0-9]{1,5})$", 1)),
        _named("query", F.try_element_at(names, F.lit(1))),
    )
    deeper = F.concat(
        F.transform(F.filter(labels, lambda _, i: (i > 0) & (i < F.size(labels) - 2)), lambda label: _named(DEEPER + "label", label)),
        F.transform(F.filter(steps, lambda _, i: i > 2), lambda step: _named(DEEPER + "step", plain(step))),
        F.transform(F.filter(names, lambda _, i: i > 0), lambda name: _named(DEEPER + "query", name)),
    )
    return F.array_sort(F.array_distinct(F.array_compact(F.concat(main, deeper))))


def _associations(baskets: DataFrame, least: float, min_confidence: float) -> tuple[DataFrame, DataFrame]:
    """Rules (tokens, verdict, confidence, pages) that at least so many baskets hold, and how often each token occurs."""
    n = max(1, baskets.count())
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, least / n), minConfidence=min_confidence).fit(baskets)
    rules = (model.associationRules.where(F.element_at("consequent", 1).startswith(LABEL))
             .select(F.array_sort("antecedent").alias("tokens"), "confidence", F.round(F.col("support") * n).alias("pages"),
                     F.substring(F.element_at("consequent", 1), len(LABEL) + 1, 99).alias("verdict")))
    return rules, model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE,
               min_pages: int = MIN_PAGES) -> DataFrame:
    """Token combinations that foretell a verdict: token (the rarest), tokens, verdict, confidence, pages.

    labelled has tokens and verdict.  Rows without a verdict speak for none: they
    lower the confidence of the combinations they hold.  No verdicts give no rules.

    The combinations of a long URL's parts would be too many to list, so a
    combination holds at most one deeper part: each of them gets a basket of its
    own, with the main places beside it.
    """
    # A share alone would let a single page speak for all others where few are labelled.
    least = max(min_support * labelled.count(), min_pages)
    label = F.array_compact(F.array(F.concat(F.lit(LABEL), "verdict")))
    is_deeper = lambda token: token.startswith(DEEPER)
    main = labelled.select(F.filter("tokens", lambda t: ~is_deeper(t)).alias("main"), F.filter("tokens", is_deeper).alias("deeper"), label.alias("label"))
    rules, often = _associations(main.select(F.concat("main", "label").alias("items")), least, min_confidence)
    parts = main.select("main", "label", F.explode("deeper").alias("part"))
    if not parts.isEmpty():
        more, parts_often = _associations(parts.select(F.concat("main", F.array("part"), "label").alias("items")), least, min_confidence)
        # Only combinations with a deeper part count each page once here.
        rules = rules.union(more.where(F.exists("tokens", is_deeper)))
        often = often.union(parts_often.where(is_deeper(F.col("token"))))
    return (rules.withColumn("token", F.explode("tokens")).join(often, "token")
            .groupBy("tokens", "verdict", "confidence", "pages")
            .agg(F.min(F.struct("freq", "token"))["token"].alias("token")))


def match_rules(shapes: DataFrame, rules: DataFrame) -> DataFrame:
    """The most confident rule for each row of shapes (distinct tokens): tokens, mined, confidence."""
    index = rules.withColumnRenamed("tokens", "needed")
    best = F.max(F.struct("confidence", "pages", "verdict"))
    return (shapes.withColumn("token", F.explode("tokens")).join(index, "token")
            .where(F.size(F.array_except("needed", "tokens")) == 0)
            .groupBy("tokens").agg(best.alias("best"))
            .select("tokens", F.col("best.verdict").alias("mined"), F.col("best.confidence").alias("confidence")))


def judge_urls(pages: DataFrame, labelled: DataFrame | None = None, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict and confidence for each row of pages.

    rule is the fixed rule that decided, else null; then the mined combinations
    decide, and a URL that none fits is allowed.  confidence is that of the
    mined rule.  labelled (url, verdict) are the URLs to learn from; without
    it, all pages, with the verdicts of the fixed rules.  Undecided pages count
    there too, as the fixed rules pick whole sites and languages: among decided
    pages alone, a language would foretell a verdict for every site.  A null URL,
    or one without ://, has an empty host and path and is allowed.  Repeated rows
    stay repeated.
    """
    def parts(frame: DataFrame, *more: Column) -> DataFrame:
        cut = frame.select(*more, "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
        return cut.withColumn("tokens", url_tokens(F.col("url"), F.col("host"), F.col("path")))

    host, path = F.col("host"), F.col("path")
    cut = parts(pages, F.col("page_id"))
    fixed = materialize(cut.withColumn("rule", fixed_rule(host, path, rules))
                        .withColumn("fixed", fixed_rule(host, path, rules, verdict=True)).drop("url"), "urls")
    known = (fixed.select("tokens", F.col("fixed").alias("verdict")) if labelled is None
             else parts(labelled.where("verdict is not null"), F.col("verdict")).select("tokens", "verdict"))
    shapes = fixed.where("fixed is null").select("tokens").distinct()
    mined = materialize(match_rules(shapes, mine_rules(known)), "url-rules")
    return fixed.join(mined, "tokens", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("fixed", "mined", F.lit("allow")).alias("verdict"),
        F.when(F.col("fixed").isNull(), F.col("confidence")).alias("confidence"))


def judge_urls_job(spark: SparkSession, folder: str) -> DataFrame:
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
