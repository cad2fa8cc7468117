"""Connected components of a large graph, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensia.llm.text import materialise


def _stars(both: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node around it."""
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("centre"), F.least("a", "m").alias("least"))
    around = both.join(least, F.col("a") == F.col("centre"))
    if larger:
        kept = around.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        kept = around.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(around.select("a", F.col("least").alias("b")))
    return kept.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a`` and ``b``).

    The component is the smallest node that can be reached.  Edges may repeat, point either
    way or lead from a node to itself; nulls link nothing.  The number of steps grows with
    the logarithm of the component size, and each step is two aggregations and joins, so a
    node with very many neighbours is spread over tasks like any skewed join key.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a is not null and b is not null")
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    links = materialise(links.where("a != b").distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _stars(both, larger=True)
        links = materialise(_stars(large, larger=False), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return nodes.join(links, F.col("node") == F.col("a"), "left").select("node", F.coalesce("b", "node").alias("component"))
