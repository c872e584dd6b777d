"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.sinks.paths import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) for every node with a link.

    ``links`` has long columns ``a`` and ``b``, in any order and repeated at will.  Each round
    turns every node's neighbourhood into a star around its smallest member, first towards
    larger and then towards smaller neighbours; the number of rounds grows with the logarithm
    of the component size.  Rounds are checkpointed to shared storage, and so are the centres of the
    stars: adaptive execution splits the neighbours of a hot node only if it joins plain inputs.
    """
    shared_root(links.sparkSession)
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    before = None
    while (state := _state(edges)) != before:
        before = state
        edges = _small_star(_large_star(edges)).checkpoint()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    centre = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")).checkpoint()
    return both.join(centre, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    centre = edges.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
    moved = edges.join(centre, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(centre.withColumnRenamed("m", "v")).distinct()
