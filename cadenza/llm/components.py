"""Connected components of a sparse link table."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.storage import saved, spread


def linked_groups(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Every linked node with the node that stands for its component, as ``node, root``.

    Each round puts the nodes in a new random order, every node joins the
    first of itself and its neighbours, and the links between the joined
    groups go on.  So a fixed share of the nodes goes in every round, also from
    long chains.  Rounds are stored: a lost executor costs one round, and no
    round's plan holds the earlier ones.
    """
    edges = saved(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct())
    groups = saved(edges.select("a").union(edges.select("b")).distinct().select(F.col("a").alias("node"), F.col("a").alias("root")))
    for turn in count():
        if edges.isEmpty():
            return groups

        def placed(node: str, turn: int = turn) -> Column:
            return F.struct(F.xxhash64(F.lit(turn), node).alias("place"), F.col(node).alias("node"))

        both = edges.union(edges.select("b", "a"))
        first = both.groupBy(F.col("a").alias("_from")).agg(F.min(F.least(placed("a"), placed("b")))["node"].alias("_to"))
        first = saved(first)
        further = first.select(F.col("_from").alias("_via"), F.col("_to").alias("_far"))
        # A node never comes after the one that joins it, so following twice is safe.
        parent = saved(first.join(spread(further), F.col("_to") == F.col("_via")).select("_from", F.col("_far").alias("_to")))
        groups = saved(groups.join(spread(parent), F.col("root") == F.col("_from"), "left").select(
            "node", F.coalesce("_to", "root").alias("root")
        ))
        edges = edges.join(spread(parent), F.col("a") == F.col("_from")).select(F.col("_to").alias("a"), "b")
        edges = edges.join(spread(parent), F.col("b") == F.col("_from")).select("a", F.col("_to").alias("b"))
        edges = saved(edges.where("a != b").distinct())
