"""URL filter: explicit rules, and host reputation for all other URLs.

A rule names a host and a path; it fits the host and its subdomains where the
URL's path starts with the rule's path, and the longest fitting rule decides.
URLs without a rule follow their host's reputation: personalised PageRank spreads
trust from hosts with allowed pages along the edges of the host graph, and distrust
from hosts with blocked pages against them (who links to a blocked host is suspect).
A host is blocked if its distrust exceeds its trust by a given factor.

Edges are the absolute links of the pages, and each host and its parent domain,
which vouch for one another.  Parallel links are summed before any shuffle.  All
work is done with DataFrame functions.

Null URLs and URLs without ``://`` have an empty host and path and are allowed.
Every page gives one output row; an empty table gives an empty result.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinstate.llm.common import materialize, read_table, text_or_empty


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
#: Share of reputation that follows edges in each step; the rest restarts at the seeds.
DAMPING = 0.85
#: Summed change of all scores, from one written step to the next, at which the walks have settled.
TOLERANCE = 1e-6
#: Steps of the walks between two written ones.
WRITE_EVERY = 4
#: A host is blocked if its distrust is more than this many times its trust.
BLOCK_FACTOR = 1.0


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL, both empty without ``://``."""
    parts = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    text = text_or_empty(url)
    host = F.translate(F.regexp_extract(text, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(text, parts, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as struct(rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """Edges (src, dst, weight) between hosts from ``pages`` of host and html."""
    target = r"""(?i)<a\s[^>]*?href\s*=\s*["']?[a-z][a-z0-9+.-]*://([^/?#"'\s>]+)"""
    links = (pages.select(F.col("host").alias("src"), F.explode(
                F.regexp_extract_all(text_or_empty("html"), F.lit(target), F.lit(1))).alias("dst"))
             .select("src", F.translate("dst", string.ascii_uppercase, string.ascii_lowercase).alias("dst"))
             .groupBy("src", "dst").agg(F.count("*").cast("double").alias("weight")))
    hosts = pages.select("host").distinct()
    labels = F.split("host", r"\.")
    # example.org and a.b.example.org know each other through b.example.org.
    steps = F.transform(F.sequence(F.lit(1), F.size(labels) - 2), lambda i: F.struct(
        F.array_join(F.slice(labels, i, F.size(labels)), ".").alias("child"),
        F.array_join(F.slice(labels, i + 1, F.size(labels)), ".").alias("parent")))
    kin = (hosts.where(F.size(labels) > 2).select(F.inline(steps)).distinct()
           .select(F.explode(F.array(F.struct(F.col("child").alias("src"), F.col("parent").alias("dst")),
                                     F.struct(F.col("parent").alias("src"), F.col("child").alias("dst")))).alias("e"))
           .select("e.src", "e.dst", F.lit(1.0).alias("weight")))
    return (links.unionByName(kin).where((F.col("src") != "") & (F.col("dst") != "") & (F.col("src") != F.col("dst")))
            .groupBy("src", "dst").agg(F.sum("weight").alias("weight")))


def spread(edges: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE,
           damping: float = DAMPING) -> DataFrame:
    """Trust and distrust of each host by personalised PageRank, run until it settles.

    ``seeds`` has host, trust and distrust, each summing to one over all hosts.
    Trust follows the edges, distrust runs against them; both walks share one
    join and one aggregation a step.
    """
    walks = edges.select(F.explode(F.array(
        F.struct(F.lit("trust").alias("walk"), F.col("src").alias("host"), F.col("dst").alias("next"), "weight"),
        F.struct(F.lit("distrust").alias("walk"), F.col("dst").alias("host"), F.col("src").alias("next"), "weight"),
    )).alias("e")).select("e.*")
    total = walks.groupBy("walk", "host").agg(F.sum("weight").alias("total"))
    walks = materialize(walks.join(total, ["walk", "host"])
                        .select("walk", "host", "next", (F.col("weight") / F.col("total")).alias("share")), "host-walks")
    start = seeds.select("host", F.explode(F.create_map(
        F.lit("trust"), F.col("trust"), F.lit("distrust"), F.col("distrust"))).alias("walk", "score")).where("score > 0")
    start = materialize(start, "host-seeds")
    restart = start.withColumn("score", F.col("score") * (1 - damping))
    rank, change = start, float("inf")
    while change > tolerance:
        before = rank
        for _ in range(WRITE_EVERY):
            moved = (rank.join(walks, ["walk", "host"])
                     .select("walk", F.col("next").alias("host"), (F.col("score") * F.col("share") * damping).alias("score")))
            rank = moved.unionByName(restart).groupBy("walk", "host").agg(F.sum("score").alias("score"))
        rank = materialize(rank, "host-rank")
        change = (rank.unionByName(before.withColumn("score", -F.col("score"))).groupBy("walk", "host")
                  .agg(F.abs(F.sum("score")).alias("change")).agg(F.sum("change")).first()[0] or 0.0)
    return rank.groupBy("host").agg(*[
        F.coalesce(F.sum(F.when(F.col("walk") == walk, F.col("score"))), F.lit(0.0)).alias(walk)
        for walk in ("trust", "distrust")])


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, tolerance: float = TOLERANCE,
               block_factor: float = BLOCK_FACTOR) -> DataFrame:
    """page_id, host, path, rule, verdict and the host's trust and distrust.

    ``pages`` has page_id, url and html.
    """
    host, path = split_url(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    ruled = parsed.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    counts = (ruled.where(F.col("host") != "").groupBy("host").agg(
        F.count(F.when(F.col("found.verdict") == "allow", 1)).alias("trust"),
        F.count(F.when(F.col("found.verdict") == "block", 1)).alias("distrust")))
    totals = counts.agg(F.greatest(F.sum("trust"), F.lit(1)).alias("all_trust"),
                        F.greatest(F.sum("distrust"), F.lit(1)).alias("all_distrust"))
    seeds = counts.crossJoin(F.broadcast(totals)).select(
        "host", (F.col("trust") / F.col("all_trust")).alias("trust"),
        (F.col("distrust") / F.col("all_distrust")).alias("distrust"))
    known = spread(host_edges(parsed), seeds, tolerance)
    distrusted = F.coalesce(F.col("distrust") > F.col("trust") * block_factor, F.lit(False))
    return (ruled.select("page_id", "host", "path", "found").join(known, "host", "left")
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", F.when(distrusted, "block").otherwise("allow")).alias("verdict"),
                    F.coalesce("trust", F.lit(0.0)).alias("host_trust"),
                    F.coalesce("distrust", F.lit(0.0)).alias("host_distrust")))


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL."""
    return judge_urls(read_table(spark, folder, "pages"))
