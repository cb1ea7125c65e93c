"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brook.session import discard, stage


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node.

    ``links`` has the columns ``a`` and ``b`` (long). Returns ``node`` and ``component``,
    the smallest node reachable. Nodes without links to others are not listed; links with a
    null end are ignored.

    The large star hangs the larger neighbours of each node on the smallest node around it,
    the small star the smaller ones. This ends when every node is either the smallest around
    it or has one link, to such a node. The smallest neighbours are staged, so that adaptive
    execution can split a node with very many links over tasks when they are joined back, and
    a lost executor costs a reread.
    """
    edges = stage(
        links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
        "components",
    )
    while True:
        ends = edges.select(F.col("b").alias("node"), F.col("a").alias("other")).union(edges.select("a", "b"))
        least = stage(
            ends.groupBy("node").agg(
                F.least("node", F.min("other")).alias("component"),
                F.count_if(F.col("other") < F.col("node")).alias("smaller"),
                F.count_if(F.col("other") > F.col("node")).alias("larger"),
            ),
            "components",
        )
        if least.where("smaller > 1 or smaller = 1 and larger > 0").isEmpty():
            discard(edges)
            return least.select("node", "component")
        wide = stage(
            edges.join(least, F.col("a") == F.col("node")).select(F.col("component").alias("a"), "b"), "components")
        discard(edges, least)
        least = stage(wide.groupBy("b").agg(F.min("a").alias("m")), "components")
        hung = wide.join(least, "b").where("m < a").select(F.col("m").alias("a"), F.col("a").alias("b"))
        edges = stage(hung.union(least.select("m", "b")).distinct(), "components")
        discard(wide, least)
