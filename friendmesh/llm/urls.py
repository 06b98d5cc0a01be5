"""Allow and block verdicts for pages, carried over to every alias of a page."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from friendmesh.llm.components import connected_components
from friendmesh.plans.workspace import shared


class Rule(NamedTuple):
    """A verdict, ``allow`` or ``block``, for a host with its subdomains and paths that start alike."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TRACKING = r"(?:utm_\w+|fbclid|gclid|ref)=[^&]*"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path with its leading slash, without query and fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits, null if none does.

    Between rules of one length the longer host wins, then ``allow``.
    """
    fits = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(
                F.lit(len(r.host + r.path)).alias("length"),
                F.lit(len(r.host)).alias("host_length"),
                F.lit(r.verdict == "allow").alias("allow"),
                F.lit(r.host + r.path).alias("rule"),
                F.lit(r.verdict).alias("verdict"),
            ),
        )
        for r in rules
    ]
    return F.array_max(F.array(*fits))


def page_address(url: Column) -> Column:
    """One spelling for urls that lead to the same page; null without a host.

    Scheme, ``www.``, default port, fragment, tracking parameters and a
    trailing slash do not count.
    """
    host = F.regexp_replace(F.regexp_replace(url_host(url), r"^www\.", ""), r":(?:80|443)$", "")
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), _TRACKING, "")
    query = F.regexp_replace(F.regexp_replace(query, "&+", "&"), "^&|&$", "")
    address = F.concat(host, F.regexp_replace(url_path(url), "/+$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))
    return F.when(host != "", address)


def alias_links(pages: DataFrame) -> DataFrame:
    """Addresses ``a, b`` of pages and what they name as their own, by canonical link or redirect; ``url`` is b's in full."""
    tag = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
    refresh = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""
    scheme, host = F.regexp_extract("url", r"(?s)^(.*?)://", 1), url_host(F.col("url"))
    target = F.col("_target")
    folder = F.regexp_extract(url_path(F.col("url")), "(?s)^(.*/)", 1)
    full = (
        F.when(target.contains("://"), target)
        .when(target.startswith("//"), F.concat(scheme, F.lit(":"), target))
        .when(target.startswith("/"), F.concat(scheme, F.lit("://"), host, target))
        .otherwise(F.concat(scheme, F.lit("://"), host, F.when(folder == "", "/").otherwise(folder), target))
    )
    return (
        pages.where(F.col("html").rlike("(?i)canonical|refresh"))
        .select("url", F.explode(F.array(F.regexp_extract("html", tag, 1), F.regexp_extract("html", refresh, 1))).alias("_target"))
        .where(target != "")
        .select(page_address(F.col("url")).alias("a"), page_address(full).alias("b"), full.alias("url"))
        .where("a is not null and b is not null")
    )


def judge_pages(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (page_id, url, html).

    A page with a matching rule gets the rule's verdict.  Any other page
    follows its aliases, that is all pages joined to it by equal addresses,
    redirects or canonical links, however long the chain: it is blocked if a
    rule blocks one of them and none is expressly allowed.  Aliases count
    whether or not they are rows of ``pages``.  What is left is allowed.  Null urls and urls without ``://`` have an empty host and path
    and no aliases.  Repeated rows stay; other columns are ignored.
    """
    url = F.col("url")
    judged = pages.select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        page_address(url).alias("_address"),
    ).withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    links = shared(alias_links(pages))
    members = connected_components(links.select("a", "b")).select(F.col("node").alias("_address"), "component")

    def with_page(rows: DataFrame) -> DataFrame:
        return rows.join(members, "_address", "left").withColumn("_page", F.coalesce("component", "_address")).drop("component", "_address")

    placed = shared(with_page(judged))
    targets = links.select(F.col("b").alias("_address"), matching_rule(url_host(url), url_path(url), rules).alias("_rule"))
    named = with_page(targets.where("_rule is not null").select("_address", F.col("_rule.allow").alias("_allow")).distinct())
    blocked = (
        placed.where("_rule is not null and _page is not null")
        .select("_page", F.col("_rule.allow").alias("_allow"))
        .unionByName(named.select("_page", "_allow"))
        .groupBy("_page")
        .agg(F.bool_or("_allow").alias("_allowed"))
        .where("not _allowed")
    )
    return placed.join(blocked, "_page", "left").select(
        "page_id",
        "host",
        "path",
        F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", F.when(F.col("_allowed").isNotNull(), "block").otherwise("allow")).alias("verdict"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts for all pages under the default rules."""
    return judge_pages(spark.read.parquet(posixpath.join(tables_dir, "pages.parquet")))
