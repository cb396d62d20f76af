"""Connected components of a link table, by joins that halve the distance to the smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.tables import persisted


def _stars(links: DataFrame, small: bool) -> DataFrame:
    """Link each node's neighbours to the smallest among them and the node.

    The large step links greater neighbours, the small step the others; alternating both
    turns every component into a star around its smallest node.
    """
    if small:
        around = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    else:
        around = links.select(F.col("a").alias("node"), F.col("b").alias("near")).unionAll(
            links.select(F.col("b"), F.col("a")))
    least = around.groupBy("node").agg(F.min("near").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    moved = around.join(least, "node")
    moved = moved.select(F.col("near").alias("a"), F.col("least").alias("b")) if small else \
        moved.filter("near > node").select(F.col("near").alias("a"), F.col("least").alias("b"))
    if small:
        moved = moved.unionAll(least.select(F.col("node"), F.col("least")))
    return moved.filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (a, b: long); a component is its smallest node.

    Rounds grow with the logarithm of the nodes.  Each is written to the shared checkpoint
    folder.  Nodes without a link to another don't appear.
    """
    now = persisted(links.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b"))
                    .filter("a <> b").distinct())
    seen = None
    while True:
        now = persisted(_stars(_stars(now, small=False), small=True))
        state = tuple(now.agg(F.count(F.lit(1)), F.sum(F.col("b").cast("decimal(38,0)")),
                              F.sum(F.hash("a", "b").cast("long"))).first())
        if state == seen:
            break
        seen = state
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        now.select(F.col("b"), F.col("b")).distinct())
