"""Judge page addresses by allow and block rules that also hold for all their aliases.

Addresses that differ only in scheme, a leading www or m, query, fragment or a
closing slash are one node.  Redirects and canonical links join nodes, and all
that are connected share a decision: allowed if a rule allows any of them, else
blocked if a rule blocks any, else allowed.  A page's own rule comes first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldlake.llm.components import connected_components

#: (host and path beginning, verdict)
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\bcontent\s*=\s*["']?[^"'>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path up to the query; both empty for null and for addresses without ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), CAPITALS, SMALL), part(2)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does."""
    rule = verdict = F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def address_node(host: Column, path: Column) -> Column:
    """One name for all plain variants of an address; null without a host."""
    return F.when(host != "", F.md5(F.concat(F.regexp_replace(host, r"^(www|m)\.", ""), F.regexp_replace(path, "/+$", "")).cast("binary")))


def full_address(target: Column, host: Column, path: Column) -> Column:
    """A link's target as seen from a page; null for places within the page, other schemes and paths with ``..``."""
    page = F.concat(F.lit("http://"), host)
    folder = F.regexp_replace(F.when(path == "", "/").otherwise(path), "[^/]*$", "")
    return (F.when(target.contains("://"), target)
            .when(target.startswith("//"), F.concat(F.lit("http:"), target))
            .when((host == "") | target.rlike(r"^$|^[?#]|^[A-Za-z][A-Za-z0-9+.-]*:|(^|/)\.\.(/|$)"), None)
            .when(target.startswith("/"), F.concat(page, target))
            .otherwise(F.concat(page, folder, F.regexp_replace(target, r"^(\./)+", ""))))


def page_links(pages: DataFrame) -> DataFrame:
    """Edges (a, b) between address nodes, from canonical links and refresh redirects."""
    html = F.coalesce("html", F.lit(""))
    targets = F.array(F.when(html.contains("canonical"), F.regexp_extract(html, CANONICAL, 1)),
                      F.when(F.lower(html).contains("http-equiv"), F.regexp_extract(html, REFRESH, 1)))
    host, path = host_and_path(F.col("url"))
    linked = pages.select(host.alias("host"), path.alias("path"), F.explode(targets).alias("target")).where("target <> ''")
    target = full_address(F.col("target"), F.col("host"), F.col("path"))
    return linked.select(address_node(F.col("host"), F.col("path")).alias("a"), address_node(*host_and_path(target)).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")


def judge_pages(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, redirects: DataFrame | None = None) -> DataFrame:
    """Per page: page_id, host, path, rule and verdict.

    ``redirects`` (source, target) adds known redirects to those in the pages' own
    html.  A page without an address has no aliases and is allowed.  Null ids and
    repeated pages are judged row by row; extra columns are not looked at.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = judged.select("*", rule.alias("rule"), verdict.alias("own"), address_node(F.col("host"), F.col("path")).alias("node"))
    edges = page_links(pages)
    if redirects is not None:
        edges = edges.unionByName(redirects.select(*(address_node(*host_and_path(F.col(c))).alias(n) for c, n in (("source", "a"), ("target", "b")))))
    groups = connected_components(edges)
    named = judged.join(groups, "node", "left").withColumn("alias", F.coalesce("component", "node"))
    # One row per group and task is shuffled, however many pages share an address.
    decided = named.where("own IS NOT NULL AND alias IS NOT NULL").groupBy("alias").agg(F.min("own").alias("shared"))
    return named.join(decided, "alias", "left").select("page_id", "host", "path", "rule", F.coalesce("own", "shared", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge_pages(spark.read.parquet(f"{source_dir}/pages.parquet"))
