"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.tables import in_steps, stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


@in_steps
def connected(links: DataFrame) -> DataFrame:
    """``(doc_id, component)`` of every node of ``links`` (``a``, ``b``); a component is named by its smallest node.

    Every round hangs each node's larger neighbours, then its smaller ones,
    on the smallest neighbour. The number of rounds grows with the logarithm
    of the longest chain, and no neighbourhood is ever gathered: a hub's rows
    are joined to one minimum, which adaptive execution can split. A link of a
    node with itself is ignored.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "links"), None
    while (now := _state(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(smaller.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
    roots = links.select(F.col("b").alias("doc_id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("doc_id"), F.col("b").alias("component")).unionByName(roots)
