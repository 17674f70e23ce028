"""URLs allowed or blocked by explicit rules and by rules learnt from labelled pages.

The learnt rules are association rules: FP-growth finds combinations of URL tokens
that occur often among labelled pages, and those that nearly always come with a bad
label become block rules.  Rules are matched by an inverted index: each rule is filed
under its rarest token, so a URL only meets rules it has a fair chance to fulfil.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.llm.documents import saved
from collocate.operators.joins import bounded_broadcast
from collocate.tables import read_table

SUPPORT = 0.002  # of all labelled pages
CONFIDENCE = 0.8
LEAST_PAGES = 20  # fewer examples prove nothing

# (host with its subdomains, start of the path, verdict)
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
_BAD = "label=bad"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for a null URL or one without ``://``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), upper, upper.lower())
    return host, F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct labels of the host and words of the path; numbers are left out."""
    path_words = F.transform(F.split(F.lower(path), r"[^\p{L}]+"), lambda w: F.concat(F.lit("/"), w))
    return F.filter(F.array_distinct(F.concat(F.split(host, r"\."), path_words)), lambda t: ~t.isin("", "/"))


def learnt_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Tokens and token combinations that foretell a bad page: ``tokens, key, confidence, support``.

    ``support`` bounds the search for combinations; a single token needs 20 bad examples
    only, however many pages there are.

    ``labelled`` has ``tokens`` and ``bad``.  A rule that another one makes needless, as
    that needs fewer of its tokens, is left out, and so is one with under 20 examples.  ``key`` is the rule's rarest token.
    """
    items = labelled.filter("bad is not null").select(F.when(F.col("bad"), F.concat("tokens", F.array(F.lit(_BAD)))).otherwise(F.col("tokens")).alias("items"))
    n = max(1, items.count())
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, max(support, LEAST_PAGES / n)), minConfidence=confidence).fit(items)
    rules = model.associationRules.filter((F.element_at("consequent", 1) == _BAD) & (F.col("lift") > 1) & (F.col("support") * n > LEAST_PAGES - 0.5)).select(F.array_sort("antecedent").alias("tokens"), "confidence", "support")
    frequency = model.freqItemsets.filter(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    examples = labelled.filter("bad is not null").select("bad", F.explode(F.array_distinct("tokens")).alias("token"))
    single = examples.groupBy("token").agg(F.count("*").alias("pages"), F.count_if("bad").alias("found"))
    share, overall = F.col("found") / F.col("pages"), F.lit(labelled.filter("bad").count() / n)
    single = single.filter((F.col("found") >= LEAST_PAGES) & (share >= confidence) & (share > overall))
    single = single.select(F.array("token").alias("tokens"), F.col("token").alias("key"), share.alias("confidence"), (F.col("found") / n).alias("support"))
    rules = rules.filter(F.size("tokens") > 1)
    keys = rules.select("tokens", F.explode("tokens").alias("token")).join(frequency, "token").groupBy("tokens").agg(F.min_by("token", F.struct("freq", "token")).alias("key"))
    rules = rules.join(keys, "tokens").select("tokens", "key", "confidence", "support").unionByName(single)
    # Rules that contain another rule have its key among their tokens.
    wider = rules.select("tokens", F.explode("tokens").alias("key")).alias("wide").join(rules.select(F.col("tokens").alias("narrow"), "key"), "key").filter((F.size("narrow") < F.size("tokens")) & (F.size(F.array_except("narrow", "tokens")) == 0))
    return rules.join(wider.select("tokens").distinct(), "tokens", "left_anti")


def matched(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct ``tokens`` of ``urls`` that fulfil a rule, with the best rule's confidence."""
    sets = urls.select("tokens").distinct()
    found = sets.select("tokens", F.explode("tokens").alias("key")).join(rules.select("key", F.col("tokens").alias("needed"), "confidence"), "key")
    found = found.filter(F.size(F.array_except("needed", "tokens")) == 0)
    return found.groupBy("tokens").agg(F.max("confidence").alias("confidence"))


def judged_urls(pages: DataFrame, labels: DataFrame, rules: list[tuple[str, str, str]] = RULES, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict`` and ``confidence``.

    ``labels`` judges pages by ``page_id`` with a boolean ``bad``; null says nothing.
    ``rules`` is a short list; a rule holds for its host and all subdomains where the
    path starts with the rule's, and the longest one wins.  Where none holds, ``rule``
    is null and a learnt rule blocks the page, with its ``confidence``; other pages
    are allowed.  Existing columns of these names are replaced.
    """
    host, path = url_parts(F.col("url"))
    new = ("host", "path", "rule", "verdict", "confidence", "tokens")
    urls = pages.select(*(c for c in pages.columns if c not in new), host.alias("host"), path.alias("path"))
    urls = urls.withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    examples = urls.select("page_id", "tokens").join(labels.select("page_id", "bad"), "page_id")
    blocked = matched(urls, learnt_rules(examples, support, confidence))
    # Few sets of tokens are blocked; a counted broadcast leaves the pages of a large host where they are.
    urls = urls.join(bounded_broadcast(saved(blocked, "blocked-urls")), "tokens", "left")

    fits = [
        F.when(((F.col("host") == h) | F.col("host").endswith(f".{h}")) & F.col("path").startswith(p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
        for h, p, v in sorted(rules, key=lambda r: -len(r[0] + r[1]))
    ]
    rule = F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")
    verdict = F.coalesce(rule["verdict"], F.when(F.col("confidence").isNotNull(), "block").otherwise("allow"))
    return urls.select(*(c for c in urls.columns if c not in ("tokens", "confidence")), rule["rule"].alias("rule"), verdict.alias("verdict"), "confidence")


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL.

    A page is a bad example if the label with its id calls it toxic or of low quality.
    """
    labels = read_table(spark, data_dir, "labels").select(F.col("doc_id").alias("page_id"), ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    found = judged_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), labels)
    return found.select("page_id", "host", "path", "rule", "verdict", "confidence")
