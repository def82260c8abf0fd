"""Connected components of a link table by randomised contraction.

Each round maps every node to the neighbour (or itself) that comes first in
a random order, replaces the ends of all links by those, and drops links
inside a merged node. The number of nodes shrinks by a constant factor per
round whatever the shape of the graph, and all rounds together handle little
more than the first one does. The last mapping is then carried back through
the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.sources.stored import stage_table


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns ``a``, ``b``); nodes of one component share the root.

    Links from a node to itself keep the node. An empty table gives an empty
    table.
    """
    links = links.select("a", "b")
    rounds: list[DataFrame] = []
    while not rounds or not links.isEmpty():
        def order(node: str, seed: int = len(rounds)) -> F.Column:
            return F.struct(F.xxhash64(F.col(node), F.lit(seed)).alias("place"), F.col(node).alias("node"))

        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(order("b")).alias("other"))
        merged = first.select(F.col("a").alias("node"), F.least(order("a"), "other")["node"].alias("root"))
        merged = stage_table(merged, "merged-nodes")
        rounds.append(merged)
        to_a, to_b = (merged.select(F.col("node").alias(c), F.col("root").alias(f"root_{c}")) for c in "ab")
        links = links.join(to_a, "a").join(to_b, "b").where("root_a <> root_b")
        links = links.select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).distinct()
        links = stage_table(links, "merged-links")
    roots = rounds.pop()
    while rounds:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = rounds.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return roots
