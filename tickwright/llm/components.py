"""Connected components of a graph given as links, by alternating star contractions.

Each round replaces every node's links by links to the smallest node it can see, so the number of rounds
grows with the logarithm of the longest chain, and a node with very many links is never gathered in one
task: the smallest neighbour is an aggregate, and the join that spreads it can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.text import cut_lineage


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node's smaller neighbours, and the node itself, to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    others = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.union(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(node, root)`` for every linked node; ``root`` is the smallest node of its component.

    ``links`` has two whole-number columns, ``a`` and ``b``; direction, repeats and self-links don't
    matter.  A root has no row of its own.  An empty table gives an empty result.
    """
    links = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct())
    state = None
    while True:
        now = links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now[0] == 0 or now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        links = cut_lineage(_small_star(_large_star(links)))
