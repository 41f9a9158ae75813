"""Connected components of a link table, without gathering links in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b) that isn't the smallest of its component.

    Alternating star contraction: each node hands its larger neighbours, then its smaller ones, to
    the smallest node it knows, until every edge points at the smallest node of its component. A
    node with many links only contributes a minimum, so no task holds all of them.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct(),
        "edges",
    )
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.min("component").alias("smallest"))
        least = least.select("node", F.least("node", "smallest").alias("smallest"))
        large = (
            both.join(least, "node")
            .where("component > node")
            .select(F.col("component").alias("node"), F.col("smallest").alias("component"))
            .distinct()
        )
        least = large.groupBy("node").agg(F.min("component").alias("smallest"))
        small = (
            large.join(least, "node")
            .select(F.explode(F.array("node", "component")).alias("node"), F.col("smallest").alias("component"))
            .where("node <> component")
            .distinct()
        )
        edges = stored(small, "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now
