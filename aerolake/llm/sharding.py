"""Dealing a corpus into shards of nearly equal size with equal texts kept together.

Groups are scheduled by longest processing time: the largest first, each to the shard that has
least so far.  Groups are as many as there are texts, so only those larger than a small share of
a shard are scheduled one by one; the others are bundled by hash first.  What is scheduled is
therefore bounded, however large the corpus.
"""

from __future__ import annotations

from heapq import heapify, heapreplace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 16
#: Bundles of small groups for each shard; no group larger than an average bundle is bundled.
BUNDLES_PER_SHARD = 256


def least_loaded(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Shard of every unit: sorted by size, each goes to the least-loaded shard; ties to the lower one."""
    heap = [(0, s) for s in range(shards)]
    heapify(heap)
    placed = {}
    for unit, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, placed[unit] = heap[0]
        heapreplace(heap, (load + size, placed[unit]))
    return placed


def deal_into_shards(docs: DataFrame, folder: str, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each row of ``docs``.

    A row's size is the UTF-8 bytes of its text plus one; a null text counts as empty.  Equal
    texts share a shard.  Slots count the rows of a shard from 0 without gaps.  Intermediate tables go below
    ``folder``, on shared storage.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
    ).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    bundles = shards * BUNDLES_PER_SHARD
    total, n = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    # At most as many groups as there are bundles can be larger than the average bundle.
    large = rows.groupBy("group").agg(F.sum("size").alias("held")).filter(F.col("held") > total / bundles)
    large = large.select("group", (F.row_number().over(Window.orderBy("group")) + bundles).alias("own")).checkpoint()
    unit = F.coalesce("own", F.pmod("group", F.lit(bundles)).cast("int"))
    rows = rows.join(F.broadcast(large), "group", "left").withColumn("unit", unit)

    # Rows of a unit are numbered in cells of bounded size, so no task numbers a whole shard.
    cell = -(-n // bundles) * 4 or 1
    held = rows.groupBy("unit").agg(F.sum("size").alias("held"), F.count("*").alias("n")).collect()
    placed = least_loaded({r.unit: r.held for r in held}, shards)
    plan = spark.createDataFrame([(r.unit, placed[r.unit], -(-r.n // cell)) for r in held], "unit int, shard int, cells long")
    rows = rows.join(F.broadcast(plan), "unit").withColumn("cell", F.pmod(F.xxhash64("row"), "cells"))
    before = Window.partitionBy("shard").orderBy("unit", "cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "unit", "cell").count().select(
        "unit", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")
    )
    within = F.row_number().over(Window.partitionBy("unit", "cell").orderBy("row")) - 1
    return rows.join(F.broadcast(starts.checkpoint()), ["unit", "cell"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + within).cast("long").alias("slot")
    )
