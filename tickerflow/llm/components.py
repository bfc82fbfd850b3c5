"""Connected components of a link table, computed with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.tables import written


def _to_smallest(edges: DataFrame, only_larger: bool) -> DataFrame:
    """Hangs neighbours of every node on the smallest of them (or on the node itself).

    With ``only_larger`` the neighbours above the node move, else the node and
    its neighbours below.  A hub's smallest neighbour is found by a partial
    aggregation, so no task gathers its links.
    """
    if only_larger:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    roots = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("root"))
    joined = both.join(roots, "a")
    if only_larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("root").alias("b")).union(
            joined.select("a", F.col("root").alias("b"))
        )
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in ``links`` (a, b): ``root`` is the smallest node it reaches.

    Self-links, repeated links and links with a null are allowed and change
    nothing; nodes without a link to another node are left out.  Every round
    is written to the shared checkpoint folder; the number of rounds grows
    with the logarithm of the longest chain.
    """
    edges = written(links.select("a", "b").where("a <> b").distinct())
    before = None
    while True:
        edges = written(_to_smallest(_to_smallest(edges, True), False))
        state = edges.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
