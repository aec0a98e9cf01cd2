"""Connected components, from links or from what nodes share."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .common import saved


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node."""
    return sharing_components(links.select(F.explode(F.array("a", "b")).alias("node"), F.struct("a", "b").alias("held")))


def sharing_components(holders: DataFrame) -> DataFrame:
    """(node, component) for rows (node, held): nodes that hold a same thing belong together.

    In each round every node merges into the smallest one that it shares
    something with, or into that one's own smallest. Merged nodes hold things as
    one, and those that share nothing more are done, so the rows shrink from
    round to round, also where chains are long. A component is named by its
    smallest node.
    """
    labels = saved(holders.select("node").distinct().select("node", F.col("node").alias("component")), "labels")
    while True:
        shared = (holders.groupBy("held").agg(F.min("node").alias("via"), F.max("node").alias("most"))
                  .where("via < most").select("held", "via"))
        near = saved(holders.join(shared, "held").groupBy("node").agg(F.min("via").alias("via")), "near")
        if near.isEmpty():
            return labels
        merged = saved(near.join(near.select(F.col("node").alias("via"), F.col("via").alias("into")), "via")
                       .select("node", "into"), "merged")
        labels = saved(labels.join(merged.withColumnRenamed("node", "component"), "component", "left")
                       .select("node", F.coalesce("into", "component").alias("component")), "labels")
        holders = saved(holders.join(merged, "node").select(F.col("into").alias("node"), "held").distinct(), "holders")
