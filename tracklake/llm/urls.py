"""Block and allow rules for URLs that also hold for a page's other addresses.

Redirects and canonical links tie addresses of one page together.  Connected
components over these links carry a decision from an address that has a rule to
those that have none.  All steps are DataFrame operations.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators.graph import connected_components
from tracklake.workspace import join_bounded, materialize

#: Host with path, and what holds for it.
RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """From the first ``://`` to a slash, question mark, hash or the end, A to Z in lower case; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(_after_scheme(url), F.lit("")), r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """From the end of the host to a question mark, hash or the end; else empty."""
    return F.regexp_extract(F.coalesce(_after_scheme(url), F.lit("")), r"^[^/?#]*([^?#]*)", 1)


def own_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, verdict) of the longest rule that fits each URL; URLs without one give no row.

    ``rules`` has ``rule`` (host, slash, start of the path) and ``verdict``.  A
    rule fits its host and all subdomains.  Of two equal rules, allow wins.
    """
    rules = rules.filter("rule IS NOT NULL").select("rule", "verdict", F.substring_index("rule", "/", 1).alias("suffix"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    parts = urls.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    met = join_bounded(parts.select("url", "path", F.explode(F.array_distinct(suffixes)).alias("suffix")), rules, "suffix")
    fits = met.filter(F.col("path").startswith(F.substring(F.col("rule"), F.length("suffix") + 1, F.length("rule"))))
    best = F.max(F.struct(F.length("rule").alias("length"), (F.col("verdict") == "allow").alias("allow"), "rule", "verdict"))
    return fits.groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.verdict")


def page_links(pages: DataFrame) -> DataFrame:
    """(src, dst): where each page says that it redirects to, or which address is its canonical one."""
    canonical = F.regexp_extract("html", r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", 0)
    refresh = F.regexp_extract("html", r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>", 0)
    targets = F.array(
        F.regexp_extract(canonical, r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1),
        F.regexp_extract(refresh, r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1),
    )
    found = pages.filter("url IS NOT NULL").select("url", F.explode(F.array_except(targets, F.array(F.lit("")))).alias("target"))
    target = F.regexp_replace("target", "&amp;", "&")
    upto = lambda pattern: F.concat(F.regexp_extract("url", pattern, 0), target)
    site = r"^[^:/?#]+://[^/?#]*"
    resolved = (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), upto(r"^[^:/?#]+:"))
        .when(target.startswith("/"), upto(site))
        .when(target.rlike(r"^[?#]"), upto(r"^[^?#]*"))
        .when(path_of(F.col("url")) == "", F.concat(F.regexp_extract("url", site, 0), F.lit("/"), target))
        .otherwise(upto(r"^[^?#]*/"))
    )
    return found.select(address(F.col("url")).alias("src"), address(resolved).alias("dst")).filter(F.col("dst").rlike(r"^[^:/?#]+://"))


def address(url: Column) -> Column:
    """A URL without its fragment, with scheme and host in lower case and without ``.`` and ``..`` in its path."""
    part = lambda i: F.regexp_extract(F.substring_index(url, "#", 1), r"^([^:/?]+://[^/?]*)?([^?]*)([\s\S]*)$", i)
    names = F.split(F.regexp_replace(part(2), r"(/\.\.?)$", "$1/"), "/")
    walked = F.aggregate(
        F.slice(names, 2, F.size(names)),
        F.array().cast("array<string>"),
        lambda done, name: F.when(name == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(name == ".", done)
        .otherwise(F.concat(done, F.array(name))),
    )
    path = F.when(part(2).rlike(r"^/(.*/)?\.\.?(/|$)"), F.concat(F.lit("/"), F.array_join(walked, "/"))).otherwise(part(2))
    return F.concat(F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), path, part(3))


def judge_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages``.

    A URL with a rule has that rule's verdict.  Any other URL is allowed if an
    address that leads to the same page has an allow rule, else blocked if one
    has a block rule, else allowed.  ``redirects`` adds known links (``src``,
    ``dst``) to those found in the pages.  A null URL is allowed.
    """
    links = page_links(pages)
    if redirects is not None:
        links = links.union(redirects.select(address(F.col("src")), address(F.col("dst"))))
    links = materialize(links.filter("src <> dst").distinct())
    ends = materialize(links.select(F.col("src").alias("id")).union(links.select("dst")).distinct())
    groups = connected_components(ends, links)
    decided = groups.join(own_rules(ends.withColumnRenamed("id", "url"), rules).withColumnRenamed("url", "id"), "id")
    verdicts = decided.groupBy("component").agg(F.min("verdict").alias("spread"))  # "allow" comes before "block"
    spread = groups.join(verdicts, "component").select(F.col("id").alias("address"), "spread")

    named = join_bounded(pages.select("page_id", "url"), own_rules(pages.select("url").distinct(), rules), "url", "left")
    judged = join_bounded(named.withColumn("address", address(F.col("url"))), spread, "address", "left")
    return judged.select(
        "page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "rule",
        F.coalesce("verdict", "spread", F.lit("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Whether the URL of each page is blocked or allowed, and by which rule."""
    pages = spark.read.parquet(os.path.join(data_folder, "pages.parquet"))
    return judge_urls(pages, spark.createDataFrame(RULES, "rule string, verdict string")).select("page_id", "host", "path", "rule", "verdict")
