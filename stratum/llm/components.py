"""Connected components of an undirected graph, without collecting edges or labels anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; the component is its smallest node.

    Each turn gives every node the smallest label among its own and its neighbours', then the
    label of that label, so distances halve from turn to turn. It ends when nothing changes.
    Repeated links, both directions and loops do no harm.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    both = stored(both.union(both.select("other", "node")).distinct(), "graph-links")
    labels = stored(both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("component")), "graph-labels")
    while True:
        seen = both.join(labels.select(F.col("node").alias("other"), "component"), "other").groupBy("node").agg(F.min("component").alias("near"))
        nearer = labels.join(seen, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        new = stored(
            nearer.join(jump, "component").select("node", "old", F.least("component", "further").alias("component")), "graph-labels"
        )
        labels = new.select("node", "component")
        if new.filter("old <> component").isEmpty():
            return labels
