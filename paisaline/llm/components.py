"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paisaline.llm.tables import written


def _pointed(edges: DataFrame) -> DataFrame:
    """Each link once, from the larger node ``a`` to the smaller node ``b``."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """For links ``(a, b)`` between comparable nodes, the smallest node ``b`` of each other node ``a``'s component.

    Each round points the larger neighbours of every node, then the smaller ones, to the smallest neighbour, until
    only stars are left. A node with very many links is one aggregate and a join that adaptive execution can
    split; no neighbour list is ever gathered. Null nodes and links of a node to itself are left out.
    """
    edges, before = written(_pointed(links), "links"), None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = _pointed(large)
        nearest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(nearest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = written(_pointed(small.union(nearest)), "links")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    return edges
