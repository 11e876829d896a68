"""URL filters: rules for hosts and paths, and a learned reputation for the rest.

A host's share of good pages is estimated from labelled pages. Few labels say
little, so the share is shrunk: a host's counts are added to a beta prior around
its registered domain's share, that one's to a prior around its suffix, and the
suffix's to one around the whole. The strength of each prior is fitted to how
much shares differ at its level (moments of the beta-binomial distribution). A
host is allowed if the lower bound of its share is high enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Suffixes of two labels under which domains are registered; all others have one.
LONG_SUFFIXES = ("ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au",
                 "com.br", "com.cn", "co.in", "co.jp", "ne.jp", "or.jp", "co.kr",
                 "com.mx", "co.nz", "com.tr", "co.za")

MIN_SHARE = 0.5
DEVIATIONS = 1.0
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null.

    ``rules`` is a short list of (verdict, host with path), such as
    ``("block", "example.com/ads/")``. A rule holds for the host and what is
    below it, if the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def _domain(host: Column) -> Column:
    """Registered domain: the suffix and one more label."""
    long = F.substring_index(host, ".", -2).isin(*LONG_SUFFIXES)
    return F.when(long, F.substring_index(host, ".", -3)).otherwise(
        F.substring_index(host, ".", -2))


def _suffix(host: Column) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*LONG_SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))


def _strength(counts: DataFrame) -> Column | float:
    """Fitted strength of the prior: how many pages it weighs as much as.

    ``counts`` has the good pages and all pages of each member of a level. The
    variance of the shares beyond that of counting is the level's own; without
    any, or with too few members, the prior is as strong as 1,000 pages.
    """
    row = (counts.agg(F.sum("good").alias("good"), F.sum("n").alias("n"),
                      F.count("*").alias("members"),
                      F.sum(F.col("good") * F.col("good") / F.col("n")).alias("squares")).first())
    if not row["n"] or row["members"] < 2:
        return 1000.0
    mean, members, n = row["good"] / row["n"], row["members"], row["n"]
    spread = row["squares"] - n * mean * mean
    noise = mean * (1 - mean)
    if noise <= 0 or spread <= members * noise:
        return 1000.0
    within = (spread - members * noise) / (noise * max(n - members, 1))
    return float(min(1000.0, max(1.0, 1 / min(within, 1.0) - 1)))


def host_reputation(hosts: DataFrame, outcomes: DataFrame, min_share: float = MIN_SHARE,
                    deviations: float = DEVIATIONS) -> DataFrame:
    """Estimated share of good pages of each host in ``hosts``, and ``allowed``.

    ``outcomes`` has one row per labelled page: ``url`` and ``good`` (0 or 1).
    Hosts without labels get their domain's or suffix's share. Without any
    labels the share is a half with the weakest bound, so nothing is allowed.
    Only counts of whole levels come back to the driver.
    """
    judged = (outcomes.where(F.col("good").isNotNull())
              .groupBy(url_host(F.col("url")).alias("host"))
              .agg(F.sum(F.col("good").cast("double")).alias("good"), F.count("*").alias("n"))
              .withColumn("domain", _domain(F.col("host")))
              .withColumn("suffix", _suffix(F.col("host"))).cache())
    domains = judged.groupBy("domain", "suffix").agg(F.sum("good").alias("good"),
                                                     F.sum("n").alias("n"))
    suffixes = judged.groupBy("suffix").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    total = judged.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    whole = ((total["good"] or 0) + 1) / ((total["n"] or 0) + 2)
    strength = {"host": _strength(judged), "domain": _strength(domains),
                "suffix": _strength(suffixes)}

    shares = F.lit(whole)
    known = (hosts.select("host").distinct()
             .withColumn("domain", _domain(F.col("host")))
             .withColumn("suffix", _suffix(F.col("host"))))
    for level, counts in (("suffix", suffixes), ("domain", domains), ("host", judged)):
        own = counts.select(level, F.col("good").alias(f"{level}_good"), F.col("n").alias(f"{level}_n"))
        good = F.coalesce(F.col(f"{level}_good"), F.lit(0.0)) + shares * strength[level]
        weight = F.coalesce(F.col(f"{level}_n"), F.lit(0)) + strength[level]
        known = known.join(own, level, "left").withColumn(f"{level}_share", good / weight)
        shares = F.col(f"{level}_share")
    weight = F.coalesce(F.col("host_n"), F.lit(0)) + strength["host"]
    bound = shares - deviations * F.sqrt(shares * (1 - shares) / (weight + 1))
    return known.select("host", shares.alias("share"), bound.alias("share_bound"),
                        (bound >= min_share).alias("allowed"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str]],
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Verdict for every row of ``pages``: the longest fitting rule's, else the host's.

    A null url, or one without ``://``, has an empty host and path and is judged
    like an unknown host. Repeated rows give repeated results.
    """
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    urls = pages.select(F.col(id_col), host.alias("host"), path.alias("path"),
                        matching_rule(host, path, rules).alias("found"))
    known = host_reputation(urls.where("found IS NULL"), outcomes)
    return urls.join(known, "host", "left").select(
        id_col, "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce(F.col("found.verdict"),
                   F.when(F.col("allowed"), "allow").otherwise("block")).alias("verdict"),
        "share", "share_bound")
