"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.llm.storage import stored


def _pull(links: DataFrame, upward: bool) -> DataFrame:
    """Tie each node's neighbours (larger or smaller ones) to the smallest node it knows."""
    both = links.union(links.select("b", "a")) if upward else links
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    near = both.where("b > a") if upward else both.select("a", F.explode(F.array("a", "b")).alias("b"))
    return (near.join(lowest, "a").where("b != low")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def component_roots(links: DataFrame) -> DataFrame:
    """Rows (``node``, ``root``) for each linked node but the roots themselves.

    ``links`` has two columns of one type, in any order, with repeats and nulls
    allowed. The root is a component's smallest node. Each round ties all
    neighbours of a node to the smallest among them, first the larger and then
    the smaller ones, until every node hangs on its root. The smallest node of
    each neighbourhood is found by a partial aggregation, so a node with very many
    links is neither sorted nor gathered.
    """
    one, two = links.columns
    edges = stored(links.select(F.greatest(one, two).alias("a"), F.least(one, two).alias("b")).where(F.col(one) != F.col(two)).distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 31)))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        edges = stored(_pull(_pull(edges, True), False), "links")
