"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingmart.llm.common import stored


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Move links to the smallest neighbour of their node ``a``.

    With ``larger_only`` every neighbour above ``a`` is linked to that smallest
    one; otherwise ``a`` and its smaller neighbours are.  Both keep components.
    """
    if larger_only:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = both.join(least, "a")
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = (joined.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", F.col("least").alias("b"))))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` ``(a, b)``; the component is its smallest node.

    Alternates two linking steps until nothing changes, so a component of any
    size stays a table of links, never a group in one task.  An empty table of
    links gives no rows; self-links count as none.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = stored(_stars(_stars(links, True), False))
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select("b", "b").distinct()))
