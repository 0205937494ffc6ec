"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node: columns ``node``, ``component``.

    ``links`` has columns ``a`` and ``b``; direction, repeats and self-links
    don't matter. Every round passes the smallest known label to all neighbours
    and then follows labels one step further, so long chains shrink quickly; each
    round is a table in the shared folder.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    edges = staged(both, "links")
    labels = staged(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = (
            edges.join(labels, edges.b == labels.node)
            .groupBy("a")
            .agg(F.min("component").alias("near"))
            .select(F.col("a").alias("node"), "near")
        )
        merged = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("mid")
        )
        jump = labels.select(F.col("node").alias("mid"), F.col("component").alias("further"))
        step = staged(
            merged.join(jump, "mid", "left").select(
                "node", "old", F.least("mid", F.coalesce("further", "mid")).alias("component")
            ),
            "labels",
        )
        labels = step.select("node", "component")
        if step.where("component != old").isEmpty():
            return labels
