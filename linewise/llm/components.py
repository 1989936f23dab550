"""Connected components of a large graph, found by rounds of joins.

Each round replaces links so that they point to ever smaller neighbours
(alternating large-star and small-star steps), until every node is linked to
the smallest node of its component alone. The number of rounds grows with the
logarithm of the longest chain. Each round is written to the checkpoint folder,
so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.session import materialize


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Links from each node's larger (or smaller) neighbours to the smallest node around it."""
    both = links.union(links.select("root", "node"))
    around = both if larger else links
    least = around.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
    near = around.join(least, "node")
    if larger:
        return near.where(F.col("root") > F.col("node")).select(F.col("root").alias("node"), F.col("least").alias("root"))
    moved = near.where(F.col("root") != F.col("least")).select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.union(least.select("node", F.col("least").alias("root"))).where(F.col("node") != F.col("root"))


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every linked node but the smallest of each component, which is ``root``.

    ``links`` has two columns of one ordered type; direction, repeats, loops and
    nulls play no part.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    edges = materialize(edges.where(F.col("node") != F.col("root")).distinct(), "links")
    before = None
    while True:
        # A step changes nothing exactly when all links are stars already.
        mark = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if before == mark:
            return edges
        before = mark
        edges = materialize(_stars(_stars(edges, larger=True).distinct(), larger=False).distinct(), "links")
