"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id reachable from every id in ``links`` (a, b).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  The
    table never grows, and rounds grow with the logarithm of a component.
    """
    links = staged(_ordered(links.select("a", "b")), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        links = _ordered(both.filter("b > a").join(least, "a").select(F.col("m").alias("a"), "b"))
        down = links.groupBy("b").agg(F.min("a").alias("m"))
        links = staged(_ordered(
            links.join(down, "b").select(F.col("m").alias("a"), F.explode(F.array("a", "b")).alias("b"))), "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("b").alias("id"), F.col("a").alias("component")).union(
        links.select(F.col("a"), F.col("a")).distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Links as (smaller, larger), each once, without loops."""
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct()
