"""Near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Fingerprints that differ in at most ``MOST_BITS`` of 64 bits are linked, and documents that a
chain of links joins form a group.  Two such fingerprints differ in at most half as many bits in
one of their halves.  So each half has a vantage-point tree: a node parts the fingerprints by
their distance to a vantage point, and only those close to its boundary are also looked up on
the other side, because by the triangle inequality no other one can have a partner there.  The
leaves are shards that are searched independently; every linked pair meets in one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from aerolake.llm.components import connected_components

SHINGLE_WORDS = 3
MOST_BITS = 3
_SEED = 42
_BITS = 64
#: Fingerprints that shape the upper tree.  They only set how evenly the shards are filled.
SAMPLE = 200_000
#: Fingerprints that a shard of the upper tree aims at, and the most that one task gets.
SHARD, LARGEST_TASK = 4_000, 60_000
_LEAF = 1_000


def fingerprint(text: bytes | None, size: int = SHINGLE_WORDS) -> int:
    """SimHash of the whole text's word shingles, repeats included.  ASCII letters are folded and
    ASCII white space parts the words; fewer words than a shingle count as one; none give zero."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(size, len(words))))))
    hashes = np.array([xxh64_intdigest(s, _SEED) for s in shingles], ">u8")
    ones = np.zeros(_BITS, np.int64)
    for at in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[at : at + 65_536].view(np.uint8)).reshape(-1, _BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the fingerprint as a signed long, one row for each row of ``docs``."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, size) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(each, "doc_id long, fingerprint long")


def near_duplicates(docs: DataFrame, folder: str, size: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links reach, the document's own included;
    rows with a null id take part but name no component.  Equal fingerprints are one node, so
    copies cost no pairs.  Intermediate tables go below ``folder``, on shared storage.
    """
    spark = docs.sparkSession
    fingerprints(docs, size).write.parquet(f"{folder}/fingerprints")
    stored = spark.read.parquet(f"{folder}/fingerprints")
    stored.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    links = linked_fingerprints(distinct, folder, most_bits)
    member = connected_components(links.select(F.col("fingerprint").alias("a"), F.col("near").alias("b")))
    member = member.unionByName(member.select(F.col("root").alias("node"), "root").distinct())
    known = distinct.join(member, distinct["fingerprint"] == member["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    # Stored, so that the join can split a group with very many fingerprints.
    smallest = known.groupBy("root").agg(F.min("first").alias("component_id")).checkpoint()
    known.join(smallest, "root").select("fingerprint", "component_id").write.parquet(f"{folder}/components")
    return stored.join(spark.read.parquet(f"{folder}/components"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def linked_fingerprints(distinct: DataFrame, folder: str, most_bits: int = MOST_BITS) -> DataFrame:
    """Pairs of distinct fingerprints at most ``most_bits`` apart that connect all that are linked.

    A shard gives a star for each group it finds, not all its pairs.
    """
    spark, n = distinct.sparkSession, distinct.count()
    share = int(min(1.0, SAMPLE / max(1, n)) * (1 << 30))
    sampled = distinct.filter(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) < share).select("fingerprint").toPandas()["fingerprint"]
    points, rng = np.sort(sampled.to_numpy(np.int64)).view(np.uint64), np.random.default_rng(7)
    leaf = max(16, len(points) * SHARD // max(1, n))
    trees = [VantageTree.over(half, most_bits // 2, leaf, rng) for half in halves(points)]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("fingerprint").to_numpy(zero_copy_only=False)
            for t, (tree, half) in enumerate(zip(trees, halves(own.view(np.uint64)))):
                for shard, members in tree.shards(half):
                    columns = [np.full(len(members), t, np.int32), np.full(len(members), shard, np.int32), own[members]]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["tree", "shard", "fingerprint"])

    distinct.select("fingerprint").mapInArrow(route, "tree int, shard int, fingerprint long").write.parquet(f"{folder}/shards")
    routed = spark.read.parquet(f"{folder}/shards")
    # A shard that the tree could not part, such as a dense family of near copies, is dealt into
    # blocks, and each pair of blocks is a task.
    sizes = routed.groupBy("tree", "shard").count()
    blocks = sizes.select("tree", "shard", F.ceil(F.col("count") * 2 / LARGEST_TASK).cast("int").alias("blocks")).checkpoint()
    own = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("blocks")).cast("int")
    dealt = (
        routed.join(F.broadcast(blocks), ["tree", "shard"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    )
    found = dealt.groupBy("tree", "shard", "low", "high").applyInPandas(partial(_link_shard, most_bits=most_bits), "fingerprint long, near long")
    return found.distinct()


def halves(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (points >> np.uint64(32)).astype(np.uint32), points.astype(np.uint32)


class VantageTree:
    """A vantage-point tree over bit patterns.  An inner node is (vantage point, radius, inside,
    outside); a leaf is its number."""

    def __init__(self, reach: int):
        self.reach, self.leaves, self.root = reach, 0, None

    @classmethod
    def over(cls, points: np.ndarray, reach: int, leaf: int, rng: np.random.Generator) -> VantageTree:
        """Part the points until at most ``leaf`` are left or a vantage point parts them no more."""
        tree = cls(reach)
        tree.root = tree._grow(points, leaf, rng)
        return tree

    def _grow(self, points: np.ndarray, leaf: int, rng: np.random.Generator):
        if len(points) > leaf:
            for vantage in rng.choice(points, 4):
                distance = np.bitwise_count(points ^ vantage)
                radius = int(np.median(distance))
                inside = distance <= radius
                if inside.all():
                    radius -= 1
                    inside = distance <= radius
                near = int((distance <= radius + self.reach).sum()), int((distance > radius - self.reach).sum())
                if inside.any() and max(near) < 0.9 * len(points):
                    return vantage, radius, self._grow(points[inside], leaf, rng), self._grow(points[~inside], leaf, rng)
        self.leaves += 1
        return self.leaves - 1

    def shards(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the positions of the points in it, those looked up over a boundary included."""
        waiting = [(self.root, np.arange(len(points)), np.ones(len(points), bool))]
        while waiting:
            node, at, home = waiting.pop()
            if not len(at):
                continue
            if isinstance(node, int):
                yield node, at
                continue
            vantage, radius, inside, outside = node
            distance = np.bitwise_count(points[at] ^ vantage).astype(np.int16)
            # Of a pair that a boundary parts, the point inside is looked up outside.
            into = np.where(home, distance <= radius, distance <= radius + self.reach)
            out = distance > radius - self.reach
            waiting.append((inside, at[into], home[into]))
            waiting.append((outside, at[out], home[out] & (distance[out] > radius)))


def _link_shard(rows: pd.DataFrame, most_bits: int) -> pd.DataFrame:
    """Stars of linked fingerprints; a large shard is parted further by trees of its own."""
    points = np.unique(rows["fingerprint"].to_numpy(np.int64)).view(np.uint64)
    if len(points) <= 2 * _LEAF:
        groups = [points]
    else:
        rng = np.random.default_rng(len(points))
        groups = [
            points[members] for half in halves(points) for _, members in VantageTree.over(half, most_bits // 2, _LEAF, rng).shards(half)
        ]
    stars = [star for group in groups for star in linked_groups(group, most_bits)]
    members = np.concatenate([s[1:] for s in stars]) if stars else np.zeros(0, np.uint64)
    centres = np.repeat([s[0] for s in stars], [len(s) - 1 for s in stars]).astype(np.uint64) if stars else members
    return pd.DataFrame({"fingerprint": members.view(np.int64), "near": centres.view(np.int64)})


def linked_groups(points: np.ndarray, most_bits: int) -> Iterator[np.ndarray]:
    """Groups of two or more points that links join.  Points already reached are compared no more,
    so a dense group costs little more than its size."""
    paired = [
        (np.bitwise_count(points[at : at + 128, None] ^ points) <= most_bits).sum(axis=1) > 1 for at in range(0, len(points), 128)
    ] if len(points) <= 4 * _LEAF else [np.ones(len(points), bool)]
    left = points[np.concatenate(paired)] if paired else points
    while len(left):
        group, at, left = [left[0]], 0, left[1:]
        while at < len(group) and len(left):
            near = np.bitwise_count(left ^ group[at]) <= most_bits
            if near.any():
                group.extend(left[near])
                left = left[~near]
            at += 1
        if len(group) > 1:
            yield np.array(group, np.uint64)
