"""URL filters whose decisions follow redirects and canonical links, in DataFrame functions alone.

A rule names a host and the beginning of a path, and fits the host and all its
subdomains; of the rules that fit a url the longest decides. Urls that redirect
to each other or name each other as canonical are aliases of one page: the connected
components of those links. A url without a rule of its own takes the decision of its
aliases: allowed if one of them is explicitly allowed, else blocked if one is
blocked, else allowed.

Defined results: a NULL url, or one without `://`, has an empty host and path and is
allowed unless an alias is blocked; of rules of equal length allow wins, then the
first by name; repeated pages get equal results; links with a missing end are ignored.
Other columns of the pages are kept; those named like a
result column are replaced.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orepass.llm.graph import connected_components, materialize


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case (A-Z) and the path of a url; both empty without `://`."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """`host, rules` for the hosts under any rule, their rules in the order of precedence."""
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    ordered = F.struct((-F.length(F.concat("rule_host", "rule_path"))).alias("order"), (F.col("action") != "allow").alias("last"),
                       F.concat("rule_host", "rule_path").alias("rule"), "rule_path", "action")
    named = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "action")
    return (hosts.select("host", F.explode(ends).alias("rule_host")).join(named, "rule_host")
            .groupBy("host").agg(F.sort_array(F.collect_set(ordered)).alias("rules")))


def judge(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """`pages` with `host, path, rule, verdict`.

    `pages` has a column `url`; `rules` has `host, path, action` (allow or block);
    `links` has `source, target`, the urls of redirects and canonical links.
    """
    ends = links.select(F.col("source").alias("url")).unionByName(links.select(F.col("target").alias("url"))).where("url is not null").distinct()

    def decided(urls: DataFrame) -> DataFrame:
        host, path = host_and_path(F.col("url"))
        urls = urls.withColumns({"host": host, "path": path})
        fits = F.filter("_rules", lambda r: F.startswith(F.col("path"), r["rule_path"]))
        return (urls.join(by_host.withColumnRenamed("rules", "_rules"), "host", "left").withColumn("_rule", F.get(fits, F.lit(0)))
                .drop("_rules"))

    hosts = pages.select("url").unionByName(ends).select(host_and_path(F.col("url"))[0].alias("host")).distinct()
    by_host = materialize(_rules_by_host(hosts, rules))
    groups = connected_components(links.select("source", "target"))
    members = groups.join(decided(ends.select("url")).select("url", F.col("_rule.action").alias("action")), F.col("node") == F.col("url"))
    verdicts = members.groupBy("component").agg(F.coalesce(F.bool_or(F.col("action") == "allow"), F.lit(False)).alias("allowed"),
                                                F.coalesce(F.bool_or(F.col("action") == "block"), F.lit(False)).alias("blocked"))
    aliases = materialize(groups.join(verdicts.where("blocked and not allowed"), "component").select(F.col("node").alias("url"), F.lit(True).alias("_blocked")))
    return (decided(pages).join(aliases, "url", "left").select(
        *[c for c in pages.columns if c not in ("host", "path", "rule", "verdict")], "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.action", F.when(F.col("_blocked"), "block").otherwise("allow")).alias("verdict")))
