"""Connected components of a link table, by label propagation with shortcuts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Each round, a node takes the smallest label around it and then the label
    of that label, so paths shrink by half. A node with very many links is
    aggregated per task before it moves.
    """
    both = cut_lineage(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("component")))
    while True:
        around = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(around, labels["node"] == around["a"]).select("node", F.least("component", "near").alias("component"), F.col("component").alias("old"))
        target = labels.select(F.col("node").alias("t"), F.col("component").alias("further"))
        updated = cut_lineage(lower.join(target, F.col("component") == F.col("t")).select("node", F.least("component", "further").alias("component"), "old"))
        labels = updated.select("node", "component")
        if updated.where("component <> old").isEmpty():
            return labels
