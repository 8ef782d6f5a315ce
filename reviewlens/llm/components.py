"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.native import stored


def _roots(parents: DataFrame) -> DataFrame:
    """Follow every chain of parents to its end; each pass doubles the steps taken."""
    while True:
        above = parents.select(F.col("id").alias("parent"), F.col("parent").alias("next"))
        ahead = stored(parents.join(above, "parent", "left").select("id", F.coalesce("next", "parent").alias("parent"), (F.col("next") < F.col("parent")).alias("moved")), "component_parents")
        parents = ahead.select("id", "parent")
        if ahead.where("moved").isEmpty():
            return parents


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``links`` (columns ``a`` and ``b``).

    In each round, every id joins its smallest neighbour, and the groups so formed become the ids of the next round.
    At least half of the ids that still have links go each time. Repeated links and links of an id to itself are fine.
    """
    found = None
    links = stored(links.where("a <> b").distinct(), "component_links")
    while found is None or not links.isEmpty():
        both = links.union(links.select("b", "a"))
        roots = _roots(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.least("a", "b").alias("parent")))
        if found is None:
            found = roots.withColumnRenamed("parent", "component")
        else:
            up = roots.select(F.col("id").alias("component"), "parent")
            found = stored(found.join(up, "component", "left").select("id", F.coalesce("parent", "component").alias("component")), "components")
        ends = [roots.select(F.col("id").alias(c), F.col("parent").alias(f"{c}2")) for c in "ab"]
        links = links.join(ends[0], "a").join(ends[1], "b").select(F.col("a2").alias("a"), F.col("b2").alias("b"))
        links = stored(links.where("a <> b").distinct(), "component_links")
    return found
