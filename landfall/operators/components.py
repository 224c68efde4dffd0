"""Connected components by repeatedly re-hanging links onto smaller nodes.

Nodes belong to groups (a customer id to the email and phone keys it used);
nodes sharing a group are linked.  A group becomes one link from each member to
its smallest member, so a group of k nodes gives k links, not k squared.

Each round has two steps.  The first hangs every larger neighbour of a node onto
the node's smallest neighbour, the second does the same with the node itself and
its smaller neighbours.  Both keep the components as they are and at least halve
long chains, so the number of rounds grows with the logarithm of the longest
chain.  The loop ends when a round changes no link; every node then hangs on the
smallest node of its component.  Links are written to shared storage every
round, which keeps lineage short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.sources.scratch import materialize


def _fingerprint(links: DataFrame) -> tuple:
    """Changes whenever the set of links does."""
    h = F.xxhash64("a", "b")
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(h), F.sum(F.pmod(h, F.lit(1 << 31)))).first())


def _hang_larger(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node, linked to the node's smallest neighbour (or the node itself)."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours, linked to the smallest of them.  ``links`` have ``a > b``."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    joined = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return joined.unionAll(least.select("a", F.col("m").alias("b"))).distinct()


def hang_on_smallest(links: DataFrame) -> DataFrame:
    """``a`` and ``b`` for every linked node but the smallest of its component, which is ``b``.

    ``links`` has columns ``a`` and ``b`` in any order.
    """
    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    before, after = None, _fingerprint(links)
    while before != after:
        links = materialize(_hang_smaller(_hang_larger(links)))
        before, after = after, _fingerprint(links)
    return links


def connected_components(nodes: DataFrame, memberships: DataFrame, node: str, group: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node value of its component) for every node."""
    members = memberships.select(F.col(node).alias("a"), F.col(group).alias("g"))
    least = members.groupBy("g").agg(F.min("a").alias("b"))
    hung = hang_on_smallest(members.join(least, "g").select("a", "b"))
    return nodes.select(node).distinct().join(hung.withColumnRenamed("a", node), node, "left") \
        .select(node, F.coalesce("b", node).alias("component"))
