"""Connected components of an undirected graph, in a few joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``.

    A component is named by its smallest node.  In each step every node takes the
    smallest name among its neighbours, and then the name that this node has itself,
    so that long chains shorten quickly.  Steps end when no name changes.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both.distinct(), "links")
    names = both.groupBy("a").agg(F.least("a", F.min("b")).alias("name")).withColumnRenamed("a", "node")
    while True:
        names = stored(names, "component-names")
        lowest = both.join(names, both["b"] == names["node"]).groupBy("a").agg(F.min("name").alias("near"))
        hooked = names.join(lowest, names["node"] == lowest["a"]).select("node", "name", F.least("name", "near").alias("near"))
        onward = names.select(F.col("node").alias("near"), F.col("name").alias("far"))
        moved = stored(hooked.join(onward, "near").select("node", "name", F.least("near", "far").alias("next")), "component-steps")
        names = moved.select("node", F.col("next").alias("name"))
        if moved.where(F.col("next") != F.col("name")).isEmpty():
            return names.withColumnRenamed("name", "component")
