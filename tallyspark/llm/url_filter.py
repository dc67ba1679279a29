"""Verdicts on urls: host and path rules, and trust over the link graph for all others.

Trust starts at hosts with allowed pages and follows links; distrust starts at
hosts with blocked pages and goes against them, for who links to a blocked host
is suspect. Both are personalised PageRank over host edges. A host is blocked if more
distrust than trust arrives at it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored

#: Share of a host's trust that its links pass on, and the relative change of every host's values at which that ends.
DAMPING, TOLERANCE = 0.85, 1e-3

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HOST = r"(?s)^.*?://([^/?#]*)"
PATH = r"(?s)^.*?://[^/?#]*([^?#]*)"
ABSOLUTE_LINK = r"(?i)\bhref\s*=\s*[\"']?[a-z][a-z0-9+.-]*://([^/?#\"'\s>]+)"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z as a-z; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, HOST, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, PATH, 1), F.lit(""))


def page_links(pages: DataFrame) -> DataFrame:
    """Host pairs (source, target) of the absolute links in ``pages`` (url, html)."""
    target = F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(ABSOLUTE_LINK), F.lit(1)))).alias("target")
    return pages.select(host_of(F.col("url")).alias("source"), target).withColumn(
        "target", F.translate("target", UPPER, LOWER))


def propagated(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Trust and distrust of each host reached: host, trust, distrust.

    ``links`` are host pairs (source, target); repeats, empty hosts and links to
    itself count for nothing. ``seeds`` are (host, trusted, blocked) with weights from 0 up.

    Each round passes on only what arrived in the one before. So a host reached for the
    first time changes wholly, and the rounds go on as long as there are such. All rounds have the
    same small plan, which Spark compiles once. They merge sorted rows, since broadcast
    tables would pile up in the driver.
    """
    pairs = links.where("source <> target AND source <> '' AND target <> ''").distinct()
    ways = stored(pairs.select(F.lit("trust").alias("kind"), F.col("source").alias("from"), F.col("target").alias("to"))
                  .unionByName(pairs.select(F.lit("distrust").alias("kind"), F.col("target").alias("from"),
                                            F.col("source").alias("to"))), "ways")
    shares = ways.groupBy("kind", "from").agg((DAMPING / F.count("*")).alias("share"))
    ways = stored(ways.join(shares, ["kind", "from"]), "shares")
    start = seeds.select("host", F.explode(F.create_map(
        F.lit("trust"), F.col("trusted").cast("double"), F.lit("distrust"), F.col("blocked").cast("double"))).alias("kind", "seed"))
    total = start.groupBy("kind").agg(F.sum("seed").alias("total"))
    start = stored(start.where("seed > 0").join(F.broadcast(total), "kind")  # two rows
                   .select("kind", "host", (F.col("seed") / F.col("total")).alias("value")), "seeds")
    first = F.col("value") * (1 - DAMPING)
    values, moving = stored(start.select("kind", "host", first.alias("value"), first.alias("new")), "trust"), True
    while moving:
        passed = values.where("new > 0").select("kind", F.col("host").alias("from"), "new")
        arriving = F.col("new") * F.col("share")
        arrived = ways.join(passed.hint("merge"), ["kind", "from"]).select(
            "kind", F.col("to").alias("host"), arriving.alias("value"), arriving.alias("new"))
        values = stored(values.withColumn("new", F.lit(0.0)).unionByName(arrived).groupBy("kind", "host").agg(
            F.sum("value").alias("value"), F.sum("new").alias("new")), "trust")
        moving = not values.where(F.col("new") > TOLERANCE * F.col("value")).isEmpty()
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("value"))), F.lit(0.0)).alias(kind)
    return values.groupBy("host").agg(of("trust"), of("distrust"))


def judge(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Each row of ``pages`` (page_id, url) with host, path, rule, verdict, trust and distrust.

    ``rules`` are (host, path, verdict allow or block). A rule fits its host and all
    subdomains if the url's path starts with the rule's; the longest rule wins.
    Where none fits, the url's host is blocked if it has more distrust than
    trust. Hosts that no seed reaches are allowed, like urls without a host.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    hosts = stored(parts.where("host <> ''").groupBy("host", "path").count(), "hosts")
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    by_end = hosts.select("host").distinct().select("host", F.explode(ends).alias("end"))
    rule = F.struct(F.length(F.concat("rule_host", "rule_path")).alias("length"), F.concat("rule_host", "rule_path").alias("rule"),
                    F.col("rule_path").alias("path"), "verdict")
    named = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    fitting = stored(by_end.join(named, F.col("end") == F.col("rule_host")).groupBy("host").agg(
        F.collect_set(rule).alias("rules")), "host_rules")  # the rules for one host and those above it

    def ruled(rows: DataFrame) -> DataFrame:
        fits = F.array_max(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])))
        return rows.join(fitting, "host", "left").withColumn("fit", fits).drop("rules")

    weight = lambda verdict: F.sum(F.when(F.col("fit.verdict") == verdict, F.col("count")).otherwise(0))
    seeds = ruled(hosts).groupBy("host").agg(weight("allow").alias("trusted"), weight("block").alias("blocked"))
    graph = stored(propagated(links, seeds), "host_trust")
    judged = ruled(parts).join(graph, "host", "left").fillna(0.0, ["trust", "distrust"])
    by_graph = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                         F.coalesce("fit.verdict", by_graph).alias("verdict"), "trust", "distrust")
