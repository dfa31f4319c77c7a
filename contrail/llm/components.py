"""Connected components of a table of links, without bringing links to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the component's smallest node) for each node that has a link.

    ``links`` has two columns of nodes.  In each round a node takes the smallest label
    among its neighbours, hands it to the node that gave its old label, and then takes that
    label's own label, so that even long chains need few rounds.
    """
    a, b = links.columns
    both = links.select(F.col(a).alias("node"), F.col(b).alias("other"))
    both = stored(both.union(both.select("other", "node")).filter("node != other").distinct(), "links")
    labels = stored(
        both.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("component")),
        "components",
    )
    while True:
        nearest = (
            both.join(labels.withColumnRenamed("node", "other"), "other")
            .groupBy("node")
            .agg(F.min("component").alias("near"))
        )
        offered = (
            labels.join(nearest, "node")
            .select(F.explode(F.array("node", "component")).alias("node"), "near")
            .groupBy("node")
            .agg(F.min("near").alias("near"))
        )
        joined = labels.join(offered, "node").select("node", "component", F.least("component", "near").alias("next"))
        jumps = labels.select(F.col("node").alias("next"), F.col("component").alias("jump"))
        labels = stored(
            joined.join(jumps, "next", "left").select(
                "node", F.col("component").alias("before"), F.least("next", F.coalesce("jump", "next")).alias("component")
            ),
            "components",
        )
        done = labels.filter("component != before").isEmpty()
        labels = labels.drop("before")
        if done:
            return labels
