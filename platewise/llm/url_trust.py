"""URL filtering: explicit rules first, then trust that spreads over host links.

Rules name a host (with all its subdomains) and a path prefix.  Hosts that no
rule decides are judged by the company they keep: personalised PageRank runs
forward from hosts with allowed pages (who trusted hosts link to is trusted)
and backward from hosts with blocked pages (who links to blocked hosts is
distrusted).  Everything is DataFrame code.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.staging import staged

# Steps of the walks between two tables that are written out.
STEPS = 4


def split_url(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path``; both empty for a null url or one without ``://``."""
    rest = F.expr("substring(url, locate('://', url) + 3)")
    known = F.coalesce(F.locate("://", F.col("url")) > 0, F.lit(False))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return pages.withColumns({
        "host": F.when(known, host).otherwise(""),
        "path": F.when(known, path).otherwise(""),
    })


def match_rule(rules: list[tuple[str, str]]) -> F.Column:
    """The longest rule that fits ``host`` and ``path``, as struct(size, rule, verdict), or null.

    ``rules`` are (verdict, "host/path-prefix") pairs.
    """
    fits = []
    for verdict, rule in rules:
        rule_host, _, rest = rule.partition("/")
        fit = (
            (F.col("host") == rule_host) | F.col("host").endswith("." + rule_host)
        ) & F.col("path").startswith("/" + rest)
        fits.append(F.when(fit, F.struct(
            F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.greatest(*fits, F.lit(None), F.lit(None)) if len(fits) < 2 else F.greatest(*fits)


def host_links(pages: DataFrame, parent_links: bool = False) -> DataFrame:
    """Weighted links between hosts: (src, dst, weight).

    Links come from absolute hrefs in the pages' HTML.  With ``parent_links`` a
    host and its parent domain also link to each other, once per page: for
    crawls where one owner runs both.
    """
    targets = F.explode(F.regexp_extract_all(
        "html", F.lit(r"""(?i)href\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""), 1))
    links = (
        pages.filter(F.col("html").contains("//"))
        .select(F.col("host").alias("src"), targets.alias("dst")).withColumn("dst", F.lower("dst"))
        .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))
    )
    if parent_links:
        parent = F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1)
        family = pages.groupBy("host").agg(F.count(F.lit(1)).alias("weight")).select(
            F.col("host").alias("src"), parent.alias("dst"), "weight")
        links = links.union(family).union(family.select("dst", "src", "weight"))
    return links.filter("src != '' AND dst != '' AND src != dst").groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def personalised_pagerank(links: DataFrame, seeds: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """(host, score) of walks that start at ``seeds`` (host, share) and go on with probability ``damping``.

    Each step moves on what the last one brought.  It ends when all that could
    still arrive anywhere is below ``tolerance`` of the whole.  Mass that
    reaches a host without outgoing links ends there.
    """
    totals = links.groupBy("src").agg(F.sum("weight").alias("total"))
    flow = links.join(totals, "src").select("src", "dst", (F.col("weight") / F.col("total")).alias("part"))
    flow = staged(flow, "host-flow")
    start = F.col("share") * (1 - damping)
    rank = staged(seeds.select("host", start.alias("score"), start.alias("new")), "host-rank")
    while True:
        moving = rank.agg(F.sum("new")).first()[0] or 0.0
        if moving * damping / (1 - damping) < tolerance or flow.isEmpty():
            return rank.select("host", "score")
        for _ in range(STEPS):
            moved = flow.join(rank, flow.src == rank.host).select(
                F.col("dst").alias("host"), (F.col("part") * F.col("new") * damping).alias("new"))
            rank = (
                rank.select("host", "score", F.lit(0.0).alias("new"))
                .union(moved.select("host", "new", "new"))
                .groupBy("host").agg(F.sum("score").alias("score"), F.sum("new").alias("new"))
            )
        rank = staged(rank, "host-rank")


def _shares(hosts: DataFrame, pages_column: str) -> DataFrame:
    some = hosts.filter(F.col(pages_column) > 0)
    total = some.agg(F.sum(pages_column).alias("total"))
    return some.join(F.broadcast(total)).select("host", (F.col(pages_column) / F.col("total")).alias("share"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], damping: float = 0.85,
               tolerance: float = 1e-4, threshold: float = 1.0, parent_links: bool = False) -> DataFrame:
    """Verdict on every page: its page_id, host, path, rule, verdict, trust and distrust.

    A host is blocked when its distrust exceeds ``threshold`` times its trust.
    Hosts that neither reaches are allowed, and so are null and malformed
    urls.  ``parent_links`` lets trust pass between a host and its parent domain.  Repeated pages are judged alike, one row each; null HTML has no
    links; an empty table gives an empty result.
    """
    found = split_url(pages.select("page_id", "url", "html")).withColumn("match", match_rule(rules))
    hosts = staged(found.filter("host != ''").groupBy("host").agg(
        F.count_if(F.col("match.verdict") == "allow").alias("allowed"),
        F.count_if(F.col("match.verdict") == "block").alias("blocked"),
    ), "hosts")
    links = staged(host_links(found, parent_links), "host-links")
    trust = personalised_pagerank(links, _shares(hosts, "allowed"), damping, tolerance)
    back = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    distrust = personalised_pagerank(back, _shares(hosts, "blocked"), damping, tolerance)
    judged = (
        hosts.select("host")
        .join(trust.withColumnRenamed("score", "trust"), "host", "left")
        .join(distrust.withColumnRenamed("score", "distrust"), "host", "left")
        .na.fill(0.0, ["trust", "distrust"])
    )
    by_links = F.when(F.col("distrust") > threshold * F.col("trust"), "block").otherwise("allow")
    return (
        found.drop("html", "url").join(staged(judged, "host-trust"), "host", "left")
        .select(
            "page_id", "host", "path", F.col("match.rule").alias("rule"),
            F.coalesce(F.col("match.verdict"), by_links).alias("verdict"), "trust", "distrust",
        )
    )
