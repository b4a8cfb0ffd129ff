"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import shuffled, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every ``node`` of the edges ``(a, b)`` to the smallest node it can reach, ``component``.

    Each round, a node takes the smallest label among its neighbours and then
    its label's own label, so chains shorten by at least half. Each round's
    labels are written to the shared folder and read back, so plans stay short;
    only whether a label changed reaches the driver. Loops and repeated edges
    do no harm; a NULL end drops the edge.
    """
    known = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(known.select(F.inline(ways)).distinct(), "graph-edges")
    lowest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
    labels = stored(lowest.select("node", F.least("node", "b").alias("component")), "graph-labels")
    while True:
        near = (
            both.join(shuffled(labels.withColumnRenamed("node", "b")), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("__near"))
        )
        lower = labels.join(shuffled(near), "node").select(
            "node", F.col("component").alias("__old"), F.least("component", "__near").alias("__label")
        )
        jump = labels.select(F.col("node").alias("__label"), F.col("component").alias("__next"))
        moved = lower.join(shuffled(jump), "__label", "left").select("node", F.least("__label", "__next").alias("component"), "__old")
        moved = stored(moved, "graph-labels")
        labels = moved.select("node", "component")
        if moved.where(F.col("component") != F.col("__old")).isEmpty():
            return labels
