"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotrip.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` of every node in ``links`` (``a``, ``b``).

    ``component`` is the smallest node that links reach; a link with a null
    end is ignored, and a link from a node to itself makes it a component.

    Each round merges every node into its first neighbour and keeps only the
    links between what is left.  The first round orders nodes by themselves,
    which finishes stars around their smallest node at once; later ones by a
    hash that changes, so that a constant share of nodes disappears however
    long the paths are.  Links and merges are written tables: nothing is
    collected, and a busy node costs one row per task.
    """
    links = stored(links.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL").distinct(), "links", True)
    left = links.where("a <> b")
    found = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().select("node", F.col("node").alias("top"))
    rounds = 0
    while not left.isEmpty():

        def rank(node: Column, salt: int = rounds) -> Column:
            return F.struct((F.xxhash64(node, F.lit(salt)) if salt else F.lit(0)).alias("order"), node.alias("node"))

        both = left.select("a", "b").union(left.select("b", "a")).toDF("node", "next")
        merges = stored(
            both.groupBy("node")
            .agg(F.min(rank(F.col("next"))).alias("next"))
            .select("node", F.least("next", rank(F.col("node")))["node"].alias("into")),
            "merges",
            True,
        )
        ends = [merges.toDF("a", "new_a"), merges.toDF("b", "new_b")]
        left = stored(
            left.join(ends[0], "a")
            .join(ends[1], "b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
            .where("a <> b")
            .distinct(),
            "links",
            True,
        )
        found = found.join(merges.toDF("top", "into"), "top", "left").select("node", F.coalesce("into", "top").alias("top"))
        rounds += 1
    found = stored(found, "components", True)
    smallest = found.groupBy("top").agg(F.min("node").alias("component"))
    return found.join(smallest, "top").select("node", "component")
