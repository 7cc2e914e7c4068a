"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxitrace.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach, itself included.

    ``links`` has the long columns a and b, in either order.  In every step a
    node takes the smallest label among its neighbours, then the label of that
    label, so long chains shorten by more than one node a step.  Labels live in
    stored tables; nothing but the number of changes reaches the driver.
    Returns node and component; nodes without links have no row.
    """
    both = stored(
        links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct(), "links"
    )
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")), "labels")
    while True:
        lowest = (
            both.join(labels, both.b == labels.node)
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
            .join(labels, "node")
            .select("node", F.least("near", "component").alias("next"), F.col("component").alias("before"))
        )
        onward = labels.select(F.col("node").alias("next"), F.col("component").alias("beyond"))
        stepped = stored(
            lowest.join(onward, "next").select("node", F.least("next", "beyond").alias("component"), "before"), "labels"
        )
        labels = stepped.select("node", "component")
        if stepped.filter("component <> before").isEmpty():
            return labels
