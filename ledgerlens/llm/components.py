"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import written


def components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (a, b) the smallest node it reaches: columns node and root.

    Each round hangs the neighbours of a node below their smallest one, first the larger
    and then the smaller neighbours, until only stars remain. The number of rounds grows
    with the logarithm of a component's size. No links give no rows.
    """
    edges = written(_pairs(links.select("a", "b")), "component_links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        edges = _pairs(both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        edges = edges.join(least, "a")
        edges = written(_pairs(edges.select(F.col("b").alias("a"), F.col("least").alias("b")).union(edges.select("a", F.col("least").alias("b")))), "component_links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("b", "b"))


def _pairs(edges: DataFrame) -> DataFrame:
    """Distinct links with the larger node first."""
    return edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
