"""Connected components of a graph of links, as repeated joins.

Every node ends with the smallest node it can reach. Each round hooks trees
onto smaller neighbours and halves the paths to the roots, so the number of
rounds grows with the logarithm of the longest chain. Rounds are written to
the shared folder; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from koinonia.llm.common import written


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node with a link to another; null ends are ignored."""

    def downward(x: Column, y: Column) -> list[Column]:
        return [F.greatest(x, y).alias("node"), F.least(x, y).alias("to")]

    edges = links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).select(*downward(F.col(a), F.col(b))).distinct()
    edges = written(edges, "links")
    while True:
        parents = edges.groupBy("node").agg(F.min("to").alias("parent"))
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("grandparent"))
        # A node moves to its grandparent, and its other neighbours go along.
        moved = edges.join(parents, "node").join(above, "parent", "left").withColumn("top", F.coalesce("grandparent", "parent"))
        ends = F.explode(F.array("node", "to"))
        step = written(
            moved.select(ends.alias("end"), "top", ((F.col("to") != F.col("parent")) | F.col("grandparent").isNotNull()).alias("moving"))
            .where(F.col("end") != F.col("top"))
            .groupBy(*downward(F.col("end"), F.col("top")))
            .agg(F.max("moving").alias("moving")),
            "links",
        )
        if not step.where("moving").limit(1).count():
            roots = step.select(F.col("to").alias("node")).distinct()
            return step.select("node", F.col("to").alias("component")).unionByName(roots.withColumn("component", F.col("node")))
        edges = step.select("node", "to")
