"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (smallest reachable node) of every node in ``links``
    (a, b).

    Each round a node takes the smallest label among itself and its neighbours,
    then the label of the node that this label names, so distances halve."""
    links = stored(links.select("a", "b").unionByName(links.selectExpr("b a", "a b")).distinct(), "links")
    labels = stored(links.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component")), "labels")
    changed = 1
    while changed:
        near = links.join(labels, links["b"] == labels["node"]).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        nearer = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("next"))
        above = labels.select(F.col("node").alias("next"), F.col("component").alias("above"))
        labels = stored(
            nearer.join(above, "next", "left").select("node", "old", F.least("next", "above").alias("component")), "labels"
        )
        changed = labels.where("component != old").limit(1).count()
        labels = labels.drop("old")
    return labels
