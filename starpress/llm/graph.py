"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def _state(edges: DataFrame) -> tuple:
    """Row count and order-free checksum of the links."""
    return tuple(edges.agg(F.count(F.lit(1)),
                           F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component): the smallest id reachable from every linked node.

    Alternates two steps until nothing changes. First every node's larger neighbours,
    then its smaller ones, are linked to the node's smallest neighbour instead. The link
    count never grows, and the rounds needed grow with the logarithm of the node count.
    Minima are aggregated before they are joined back, so a node with very many links
    is never gathered in one task. Nodes without links are absent; links of a node with
    itself and links with a null end are ignored.
    """
    edges = (links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
             .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") != F.col("v")))
             .distinct())
    edges = stored(edges, "links")
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = (both.where(F.col("v") > F.col("u")).join(least, "u")
                  .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = (larger.join(least, "u")
                   .select(F.explode(F.array(F.struct(F.col("u"), F.col("m").alias("v")),
                                             F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
                           .alias("e")).select("e.*").where(F.col("u") != F.col("v")).distinct())
        edges = stored(smaller, "links")
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
