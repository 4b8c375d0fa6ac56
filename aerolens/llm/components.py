"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.llm.store import RunFolder


def connected_components(run: RunFolder, edges: DataFrame, name: str) -> DataFrame:
    """The smallest node of its component (``root``) for every node of ``edges`` (a, b).

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours to the smallest.
    Components shrink to stars in a number of rounds that grows with the logarithm
    of their size.  Each round is a written table.
    """

    def smallest(links: DataFrame) -> DataFrame:
        return links.groupBy("a").agg(F.min("b").alias("low"))

    state = None
    stars = run.table(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(),
        f"{name}-0",
    )
    step = 0
    while True:
        step += 1
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = smallest(both).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # Every node also keeps its link to its own smallest neighbour.
        large = large.union(low.where("a > low")).distinct()
        linked = large.join(smallest(large), "a")
        small = linked.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b")
        stars = run.table(small.union(linked.select("a", F.col("low").alias("b"))).distinct(), f"{name}-{step}")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    nodes = stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.union(stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
