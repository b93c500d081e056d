"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import stored


def _towards_minimum(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours (the larger ones, or the smaller ones) to its smallest neighbour."""
    if larger_only:
        sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = sides.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
    found = sides.join(least, F.col("a") == F.col("node"))
    if larger_only:
        out = found.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = found.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(least.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return out.filter(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(node, component)`` for every node of a link; the component is its smallest node.

    ``links`` has the integer columns ``a`` and ``b``.  Links are rewired
    towards each neighbourhood's smallest node until they form one star per
    component.  A step only aggregates minima and joins them back, so a node
    with very many links is never gathered in one place.
    """
    links = stored(links.select("a", "b").filter(F.col("a") != F.col("b")).distinct(), "links")
    before = None
    while True:
        mark = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if mark == before or mark[0] == 0:
            break
        before = mark
        links = stored(_towards_minimum(_towards_minimum(links, True), False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
