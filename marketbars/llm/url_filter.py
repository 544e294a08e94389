"""Allow or block web pages by host and path rules that also reach a page's aliases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators.components import connected_components

# Host and path of each rule, and what it says. A rule holds for all subdomains
# and for all paths that begin with its own.
PAGE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, _UPPER, _UPPER.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """The address that the variants of a page redirect to.

    Scheme, ``www.`` or ``m.`` before the host, the query, the fragment, a
    final slash and a final ``.html`` do not tell pages apart.
    """
    host = F.regexp_replace(url_host(url), r"^(www|m)\.", "")
    return F.concat(host, F.regexp_replace(url_path(url), r"(\.html|/)+$", ""))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each distinct ``url``: ``url``, ``rule`` and ``action``.

    ``rules`` has ``host``, ``path`` and ``action``. Each host is looked up by
    its suffixes, so the work does not grow with the number of rules. Of rules
    with one host and path, an allow wins.
    """
    labels = F.split(F.col("host"), r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    parts = urls.select("url").distinct().select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    fitting = (
        parts.where("host <> ''")
        .select("url", "path", F.explode(suffixes).alias("suffix"))
        .join(rules.select(F.col("host").alias("suffix"), F.col("path").alias("rule_path"), "action"), "suffix")
        .where(F.startswith("path", "rule_path"))
    )
    rule = F.concat("suffix", "rule_path")
    best = F.max(F.struct(F.char_length(rule), F.col("action") == "allow", rule.alias("rule"), F.col("action"))).alias("best")
    return fitting.groupBy("url").agg(best).select("url", "best.rule", "best.action")


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame | None = None, url_col: str = "url") -> DataFrame:
    """``pages`` with ``rule`` and ``verdict`` (allow or block).

    A page's own longest rule decides. A page without one shares the fate of
    its aliases: the pages connected to it through redirects and canonical
    links, over any number of steps. It is blocked if a rule blocks one of them
    and none is explicitly allowed; a page that no rule reaches is allowed.

    ``links`` has ``source`` and ``target`` addresses of redirects and
    canonical links, if known. Every page also redirects to its canonical
    address. A null or malformed url has no host, no rule and no aliases, and
    is allowed. Repeated rows are judged each.
    """
    urls = pages.select(F.col(url_col).alias("url")).distinct().where(url_host(F.col("url")) != "")
    edges = urls.select(F.concat(F.lit("url "), "url").alias("source"), F.concat(F.lit("page "), canonical_url(F.col("url"))).alias("target"))
    if links is not None:
        named = [F.concat(F.lit("page "), canonical_url(F.col(end))).alias(end) for end in ("source", "target")]
        edges = edges.union(links.select(*named))
    # Strings become numbers first: the rounds then move 8 bytes for an address.
    numbered = edges.select(F.xxhash64("source").alias("source"), F.xxhash64("target").alias("target"))
    aliases = connected_components(numbered)

    ruled = match_rules(urls, rules)
    placed = urls.withColumn("node", F.xxhash64(F.concat(F.lit("url "), "url"))).join(aliases, "node").join(ruled, "url", "left")
    fate = placed.groupBy("component").agg(
        F.bool_or(F.col("action") == "allow").alias("some_allowed"), F.bool_or(F.col("action") == "block").alias("some_blocked")
    )
    blocked = F.coalesce("some_blocked", F.lit(False)) & ~F.coalesce("some_allowed", F.lit(False))
    verdicts = placed.join(fate, "component").select(
        "url", "rule", F.coalesce("action", F.when(blocked, "block").otherwise("allow")).alias("verdict")
    )
    return (
        pages.alias("pages")
        .join(verdicts.alias("verdicts"), F.col(f"pages.{url_col}") == F.col("verdicts.url"), "left")
        .select("pages.*", "verdicts.rule", F.coalesce("verdicts.verdict", F.lit("allow")).alias("verdict"))
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every address of the ``pages`` table by the page rules."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(list(PAGE_RULES), "host string, path string, action string")
    return judge_urls(pages, rules).select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "rule", "verdict"
    )
