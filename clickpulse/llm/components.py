"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.frames import saved


def large_star(links: DataFrame) -> DataFrame:
    """Ties every larger neighbour of a node to the node's least neighbour or itself."""
    both = links.union(links.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.join(least, "node")
        .filter("other > node")
        .select(F.col("other").alias("a"), F.least("node", "least").alias("b"))
        .distinct()
    )


def small_star(links: DataFrame) -> DataFrame:
    """Ties a node and all its smaller neighbours to the least of them; needs ``a > b``."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return (
        links.join(least, "a")
        .select(F.explode(F.array(F.struct("a", "least"), F.struct(F.col("b").alias("a"), "least"))).alias("x"))
        .select(F.col("x.a").alias("a"), F.col("x.least").alias("b"))
        .filter("a != b")
        .distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """The least node that each linked node can reach.

    ``links`` has two whole-number columns; direction, repeats and loops do
    not matter.  Returns ``(id, component)`` for every node that has a link
    to another node.  Each step keeps at most as many links as there were, and
    the number of steps grows with the logarithm of the number of nodes.
    """
    a, b = links.columns
    links = saved(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a != b").distinct()
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.toDF("id", "component")
        before = state
        links = saved(small_star(large_star(links)))
