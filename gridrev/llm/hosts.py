"""Judging web pages by URL rules and by trust spread over links between hosts.

A URL that a rule covers gets the rule's verdict.  The others get their host's:
trust starts at hosts with allowed pages and follows links, distrust starts at
hosts with blocked pages and follows links backwards (who links to a bad host is
suspect), and a host where distrust prevails is blocked.  Every judged page
starts with one unit of either.  A host also counts as linked with the domain
above it.  Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridrev.llm.saved import cut

# Rule (host and path prefix) -> verdict; a rule covers the host's subdomains too.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

DAMPING = 0.85
# Ranks are spread until so many further steps reach no other host and move no more than this share of them.
STEPS_AT_A_TIME = 4
TOLERANCE = 0.01
# A host is blocked when trust makes up less than this share of its trust and distrust.
LEAST_TRUST = 0.25

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINKED_HOST = r"""(?i)\shref\s*=\s*["']?https?://([^/?#"'<>\s]+)"""


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``."""
    return F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def longest_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct with its verdict, or NULL."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))).otherwise(found)
    return found


def with_rules(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` by the rules alone, and the page's ``html``."""
    url = F.coalesce(F.col("url"), F.lit(""))
    rows = pages.select("page_id", "html", host_of(url).alias("host"), path_of(url).alias("path"))
    found = rows.withColumn("found", longest_rule(rules))
    return found.select("page_id", "html", "host", "path", "found.rule", "found.verdict")


def host_links(judged: DataFrame) -> DataFrame:
    """Distinct links ``source, target`` between hosts, those with the domain above included."""
    pages = judged.where(F.col("host") != "")
    targets = F.array_distinct(F.regexp_extract_all("html", F.lit(LINKED_HOST), F.lit(1)))
    links = pages.select(F.col("host").alias("source"), F.explode(targets).alias("target"))
    links = links.withColumn("target", F.translate("target", UPPER, LOWER))
    hosts = pages.select(F.col("host").alias("source")).distinct()
    above = hosts.withColumn("target", F.regexp_extract("source", r"^[^.]+\.([^.]+\..+)$", 1)).where("target <> ''")
    both = above.unionByName(above.select(F.col("target").alias("source"), F.col("source").alias("target")))
    return links.unionByName(both).where("source <> target").distinct()


def host_trust(judged: DataFrame) -> DataFrame:
    """``host, trust, distrust`` after personalised PageRank from the hosts with judged pages.

    Trust and distrust are spread together: each link carries trust to its
    target and distrust back to its source, in equal parts per sender.
    """
    links = host_links(judged)
    flows = links.select(F.lit("allow").alias("kind"), F.col("source").alias("sender"), F.col("target").alias("host"))
    flows = flows.unionByName(links.select(F.lit("block").alias("kind"), F.col("target").alias("sender"), F.col("source").alias("host")))
    parts = flows.groupBy("kind", "sender").agg(F.count("host").alias("parts"))
    flows = cut(flows.join(parts, ["kind", "sender"]))

    seeds = judged.where(F.col("verdict").isNotNull() & (F.col("host") != "")).groupBy("verdict", "host").count()
    seeds = cut(seeds.select(F.col("verdict").alias("kind"), "host", F.col("count").cast("double").alias("rank")))

    ranks, settled = seeds, False
    while not settled:
        before = ranks
        for _ in range(STEPS_AT_A_TIME):
            sent = flows.join(ranks.withColumnRenamed("host", "sender"), ["kind", "sender"]).select(
                "kind", "host", (DAMPING * F.col("rank") / F.col("parts")).alias("rank")
            )
            started = seeds.withColumn("rank", (1 - DAMPING) * F.col("rank"))
            ranks = sent.unionByName(started).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        ranks = cut(ranks)
        both = ranks.select("kind", "host", "rank", F.lit(0.0).alias("old")).unionByName(
            before.select("kind", "host", F.lit(0.0).alias("rank"), F.col("rank").alias("old"))
        )
        moved = both.groupBy("kind", "host").agg(F.sum("rank").alias("rank"), F.sum("old").alias("old"))
        # Without seeds there is nothing to spread, and the sums are NULL.
        share = F.sum(F.abs(F.col("rank") - F.col("old"))) <= TOLERANCE * F.sum("old")
        settled = moved.agg(F.coalesce(share & ~F.bool_or(F.col("old") == 0), F.lit(True))).first()[0]
    trust, distrust = (F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0) for kind in ("allow", "block"))
    return ranks.groupBy("host").agg(F.sum(trust).alias("trust"), F.sum(distrust).alias("distrust"))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """A verdict for the URL of every page.

    Returns ``page_id, host, path, rule, verdict``, one row per input row.
    ``rule`` is the longest rule that fits, or NULL; ``verdict`` is its
    ``allow`` or ``block``, else that of the host.  NULL URLs and those without
    ``://`` have an empty host and path.  Hosts that neither trust nor distrust
    reaches are allowed.
    """
    judged = with_rules(pages, rules)
    trusted = F.col("trust") >= LEAST_TRUST * (F.col("trust") + F.col("distrust"))
    blocked = host_trust(judged).where(~trusted).select("host", F.lit("block").alias("by_host"))
    columns = ["page_id", "host", "path", "rule"]
    ruled = judged.where(F.col("rule").isNotNull()).select(*columns, "verdict")
    others = judged.where(F.col("rule").isNull()).join(blocked, "host", "left")
    return ruled.unionByName(others.select(*columns, F.coalesce("by_host", F.lit("allow")).alias("verdict")))
