"""Allow or block urls by rules, and hosts without a rule by whom they link to.

Rules name a host and the start of a path; a rule covers the host's subdomains, and the
longest rule that fits a url decides.  Most hosts have no rule.  They are judged by their
place in the link graph:

* trust starts at hosts whose pages the rules allow and follows links forwards: a good site
  seldom links to a bad one;
* distrust starts at hosts whose pages the rules block and follows links backwards: who links
  to a bad site is suspect.

Both are personalised PageRanks.  A host is blocked when its distrust exceeds its trust by a
factor.  The work is joins and sums over host edges; pages are reduced to hosts before.

Defined cases: a NULL url, or one without ``://``, has an empty host and path and is judged
by the graph like any host; links of a host to itself count for nothing; a host without any
rank is allowed; repeated pages stay repeated; empty tables give no rows.
"""

from __future__ import annotations

import itertools
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmart.llm.storage import stored

RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
DAMPING = 0.7
TOLERANCE = 0.01
STEPS_PER_WRITE = 5
MAX_DISTRUST_TO_TRUST = 2.0
# Ranks that can still change by less than this differ by rounding only.
ROUNDING = 1e-15

AUTHORITY = r"(?s)^.*?://([^/?#]*)([^?#]*)"
ABSOLUTE_LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    return F.coalesce(lower_ascii(F.regexp_extract(url, AUTHORITY, 1)), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, AUTHORITY, 2), F.lit(""))


def html_links(pages: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` hosts of absolute links in ``pages(url, html)``, with counts."""
    targets = F.regexp_extract_all("html", F.lit(ABSOLUTE_LINK), F.lit(1))
    return (
        pages.select(host_of(F.col("url")).alias("src"), F.explode(targets).alias("dst"))
        .groupBy("src", lower_ascii(F.col("dst")).alias("dst"))
        .agg(F.count("*").alias("links"))
    )


def rules_of_hosts(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``hosts(host)`` with an array ``rules`` of those that cover the host, longest first."""
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    of_suffix = rules.select(
        F.col("host").alias("suffix"),
        F.struct(
            F.length(F.concat("host", "path")).alias("size"),
            F.concat("host", "path").alias("rule"),
            "path",
            "verdict",
        ).alias("r"),
    )
    return (
        hosts.select("host", F.explode(suffixes).alias("suffix"))
        .join(of_suffix, "suffix")
        .groupBy("host")
        .agg(F.sort_array(F.collect_set("r"), asc=False).alias("rules"))
    )


def is_suspect(trust: Column, distrust: Column) -> Column:
    return distrust > MAX_DISTRUST_TO_TRUST * trust


def rank_of(kind: str, of: Column | None = None) -> Column:
    """The rank of one kind in a group of ``(kind, rank)`` rows, of those where ``of`` holds."""
    counted = F.col("kind") == kind
    return F.sum(F.when(counted if of is None else counted & of, F.col("rank")).otherwise(0.0))


def changes(before: DataFrame, after: DataFrame) -> tuple[int, int]:
    """Ranks that ``after`` has more than ``before``, and hosts judged differently by it."""
    new = F.col("new")
    row = (
        before.withColumn("new", F.lit(False))
        .unionByName(after.withColumn("new", F.lit(True)))
        .groupBy("host")
        .agg(
            F.sum(F.when(new, 1).otherwise(-1)).alias("reached"),
            is_suspect(rank_of("allow", new), rank_of("block", new)).alias("now"),
            is_suspect(rank_of("allow", ~new), rank_of("block", ~new)).alias("earlier"),
        )
        .agg(F.sum("reached").alias("reached"), F.count_if(F.col("now") != F.col("earlier")).alias("judged"))
        .first()
    )
    return row.reached or 0, row.judged


def propagate(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Trust and distrust of every host that ``seeds(kind, host, weight)`` reach over ``links``.

    ``kind`` is ``allow`` or ``block``.  Steps are made until the ranks lie within ``TOLERANCE``
    of their limit, no further host is reached and no host is judged differently.
    """
    between = links.where(F.col("src") != F.col("dst"))
    directed = between.select(
        F.lit("allow").alias("kind"), F.col("src").alias("from"), F.col("dst").alias("to"), "links"
    ).unionByName(
        between.select(
            F.lit("block").alias("kind"), F.col("dst").alias("from"), F.col("src").alias("to"), "links"
        )
    )
    out = directed.groupBy("kind", "from").agg(F.sum("links").alias("all_links"))
    edges = stored(
        directed.join(out, ["kind", "from"]).select(
            "kind", "from", "to", (F.col("links") / F.col("all_links")).alias("share")
        ),
        "host-edges",
    )
    total = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    start = stored(
        seeds.join(total, "kind").select(
            "kind", "host", (F.col("weight") / F.col("total")).alias("rank")
        ),
        "host-seeds",
    )
    ranks = written = start
    for step in itertools.count(1):
        passed_on = (
            ranks.withColumnRenamed("host", "from")
            .join(edges, ["kind", "from"])
            .select("kind", F.col("to").alias("host"), (DAMPING * F.col("rank") * F.col("share")).alias("rank"))
        )
        restart = start.withColumn("rank", (1 - DAMPING) * F.col("rank"))
        ranks = passed_on.unionByName(restart).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if step % STEPS_PER_WRITE == 0:
            ranks = stored(ranks, "host-ranks")
            if DAMPING**step <= TOLERANCE:
                reached, judged = changes(written, ranks)
                if not reached and (not judged or DAMPING**step < ROUNDING):
                    break
            written = ranks
    return ranks.groupBy("host").agg(
        rank_of("allow").alias("trust"), rank_of("block").alias("distrust")
    )


def judge(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Host, path, deciding rule and verdict of every row of ``pages(page_id, url)``.

    ``rules`` has ``host, path, verdict``; ``links`` has ``src, dst, links`` between hosts.
    """
    parsed = pages.select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")
    )
    covered = stored(rules_of_hosts(parsed.select("host").distinct(), rules), "host-rules")
    fitting = F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"]))
    ruled = parsed.join(covered, "host", "left").select(
        "page_id", "host", "path", F.get(fitting, F.lit(0)).alias("r")
    )
    seeds = (
        ruled.where(F.col("r").isNotNull())
        .groupBy(F.col("r.verdict").alias("kind"), "host")
        .agg(F.count("*").alias("weight"))
    )
    ranks = stored(propagate(links, seeds), "host-trust")
    by_graph = F.when(is_suspect(F.col("trust"), F.col("distrust")), "block").otherwise("allow")
    return ruled.join(ranks, "host", "left").select(
        "page_id",
        "host",
        "path",
        F.col("r.rule").alias("rule"),
        F.coalesce("r.verdict", by_graph).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )


def default_rules(spark: SparkSession) -> DataFrame:
    """The rules of this library as a table."""
    return spark.createDataFrame(RULES, "host string, path string, verdict string")
