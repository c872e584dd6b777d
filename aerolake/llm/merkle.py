"""A Merkle manifest: one hash that vouches for every row of a dataset, and proofs for single rows.

Rows become leaves.  The leaves of each group, in order, form a tree whose nodes are hashes of up to 16
children; the groups' topmost nodes form one more tree, whose top is the root.  Whoever knows the root can
check a row by its leaf and the hashes beside its way up.

Built levels are stored as node rows that name their parent.  To check rows, a recursive query climbs them:
at every level it appends the siblings and folds the leaf's hash, as it reads now, into that of the parent.  Leaves
that share a parent share their way up, so one row climbs for up to 16 of them and carries the siblings once.

Hashes are SHA-256, kept as 32 bytes and fed to the next hash as lower-case hexadecimal text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.operators.joins import broadcast_if_bounded

FAN_OUT = 16
#: Offsets of sorted runs are broadcast up to this number: one for each partition and group.
MOST_BROADCAST_OFFSETS = 200_000
#: Name of the tree over all groups; those of the groups start with "=", or are empty for the null group.
_TOP = "*"


def row_digest(*columns: Column) -> Column:
    """Hash of the columns' text forms, each with its length in bytes before it; null is ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def as_hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def digest_of(digests: Column) -> Column:
    """Hash of digests that follow each other."""
    return F.unhex(F.sha2(as_hex(digests), 256))


def numbered(rows: DataFrame, group: str, order: list[str], folder: str) -> DataFrame:
    """``rows`` with ``at``, the place within the group from 0 in the given order, and ``n``, the group's size.

    Rows are sorted across all tasks, whatever a group's size, and stored below ``folder``; only the
    number of rows that each partition holds of a group is summed up.
    """
    spark, groups = rows.sparkSession, Window.partitionBy(group)
    ordered = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ordered.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    stored = spark.read.parquet(folder).withColumn("task", F.shiftright("row", 33))
    held = stored.groupBy(group, "task").agg(F.min("row").alias("first"), F.count("*").alias("held"))
    before = F.coalesce(F.sum("held").over(groups.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = held.select(F.col(group).alias("of_group"), F.col("task").alias("of_task"), (before - F.col("first")).alias("shift"), F.sum("held").over(groups).alias("n"))
    starts = broadcast_if_bounded(starts, MOST_BROADCAST_OFFSETS)
    same = (stored["task"] == starts["of_task"]) & stored[group].eqNullSafe(starts["of_group"])
    return stored.join(starts, same).withColumn("at", F.col("row") + F.col("shift")).drop("row", "task", "of_group", "of_task", "shift")


@dataclass
class Manifest:
    """A dataset's trees, on shared storage.

    ``runs`` has a row for up to 16 leaves that share a parent: ``tree``, the parent's key ``node`` and the
    ``children``.  ``links`` has one for every other node below the root: its key ``node``, the siblings' digests
    ``before`` and ``after`` it, and its ``parent``.  ``subroots`` has the top ``digest`` of every group's ``tree``.
    """

    root: bytes
    root_node: str
    runs: DataFrame
    links: DataFrame
    subroots: DataFrame


def _parents(nodes: DataFrame, level: int, *carried: str) -> DataFrame:
    """The level above ``nodes`` (``tree``, ``at``, ``n``, ``digest`` and what is carried), with its children in order."""
    children = F.array_sort(F.collect_list(F.struct("at", "digest", *carried)))
    parents = nodes.groupBy("tree", "n", F.floor(F.col("at") / FAN_OUT).alias("at")).agg(children.alias("children"))
    run = F.unhex(F.array_join(F.transform("children", lambda c: F.hex(c["digest"])), ""))
    return parents.withColumn("run", run).select(
        "tree",
        "at",
        F.ceil(F.col("n") / FAN_OUT).alias("n"),
        F.concat_ws("/", F.lit(str(level)), "at", "tree").alias("node"),
        # A lone leaf is the top of its tree as it is.
        F.when(F.col("n") == 1, F.col("run")).otherwise(digest_of(F.col("run"))).alias("digest"),
        "run",
        "children",
    )


def _grow(nodes: DataFrame, widest: int, folder: str) -> tuple[DataFrame, list[DataFrame]]:
    """Store the levels above ``nodes``, of which a tree has up to ``widest``.  Returns all nodes and the links."""
    spark, level, links = nodes.sparkSession, 1, []
    levels = [nodes.select("tree", "at", "n", "node", "digest")]
    while widest > 1:
        level, widest = level + 1, -(-widest // FAN_OUT)
        _parents(levels[-1].filter("n > 1"), level, "node").write.parquet(f"{folder}/{level}")
        parents = spark.read.parquet(f"{folder}/{level}")
        each = parents.select("run", F.col("node").alias("parent"), F.posexplode("children").alias("slot", "child"))
        links.append(each.selectExpr("child.node", "left(run, 32 * slot) AS before", "substring(run, 32 * slot + 33) AS after", "parent"))
        levels.append(parents.select(levels[0].columns))
    return reduce(DataFrame.unionAll, levels), links


def build_manifest(leaves: DataFrame, folder: str) -> Manifest | None:
    """Trees over ``leaves`` (``group``, ``doc_id``, ``digest``, ``found``), stored below ``folder``.

    ``found`` is the digest of the same row as it reads now, for ``check_rows``.  Groups ascend by name and leaves
    by id, nulls first; rows with the same id ascend by digest.  A table without rows has no root and gives ``None``.
    """
    spark = leaves.sparkSession
    tree = F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit(""))
    leaves = numbered(leaves.select(tree.alias("tree"), "doc_id", "digest", "found"), "tree", ["doc_id", "digest", "found"], f"{folder}/leaves")
    widest = leaves.agg(F.max("n")).first()[0]
    if widest is None:
        return None
    _parents(leaves, 1, "doc_id", "found").write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    nodes, links = _grow(runs, -(-widest // FAN_OUT), f"{folder}/groups")

    tops = nodes.filter("n = 1").select(F.lit(_TOP).alias("all"), "tree", "node", "digest")
    subroots = numbered(tops, "all", ["tree"], f"{folder}/subroots")
    nodes, above = _grow(subroots.select(F.col("all").alias("tree"), "at", "n", "node", "digest"), subroots.count(), f"{folder}/top")
    root = nodes.filter("n = 1").first()
    none = spark.createDataFrame([], "node string, before binary, after binary, parent string")
    return Manifest(bytes(root["digest"]), root["node"], runs, reduce(DataFrame.unionAll, links + above, none), subroots.select("tree", "digest"))


#: Every step takes a run of leaves to the parent of the node it has reached.
CLIMB = """
WITH RECURSIVE climb (start, node, siblings, found) AS (
  SELECT node, node, X'', found FROM {first}
  UNION ALL
  SELECT start, link.parent, concat(siblings, before, after),
    transform(found, f -> unhex(sha2(lower(hex(concat(before, f, after))), 256)))
  FROM climb JOIN {links} AS link ON climb.node = link.node)
SELECT start, siblings, found FROM climb WHERE node = {root}
"""
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"


def check_rows(manifest: Manifest, folder: str) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof`` and ``folded`` for every leaf, as binary digests.

    ``proof`` is the siblings' digests on the way up, level by level and from left to right.  ``folded`` is the root
    that they give together with the row as it was found: another one than ``root`` if the row has changed.
    """
    spark, runs = manifest.runs.sparkSession, manifest.runs
    lone = F.col("run") == F.col("digest")
    rest = [F.expr("left(run, 32 * slot)"), F.expr("substring(run, 32 * slot + 33)")]
    folded = F.transform(
        "children",
        lambda c, slot: F.when(lone, c["found"]).otherwise(
            digest_of(F.concat(F.substring(F.col("run"), F.lit(1), 32 * slot), c["found"], F.substring(F.col("run"), 32 * slot + 33, F.lit(32 * FAN_OUT))))
        ),
    )
    limit = spark.conf.get(_ROW_LIMIT)
    spark.conf.set(_ROW_LIMIT, "-1")
    try:
        climb = spark.sql(CLIMB, first=runs.select("node", folded.alias("found")), links=manifest.links, root=manifest.root_node)
        climb.write.parquet(f"{folder}/climb")
    finally:
        spark.conf.set(_ROW_LIMIT, limit)
    ways = spark.read.parquet(f"{folder}/climb")

    subroots = broadcast_if_bounded(manifest.subroots.withColumnRenamed("digest", "subroot"), MOST_BROADCAST_OFFSETS, stored=True)
    rows = runs.select("tree", F.col("node").alias("start"), "run", "children").join(ways, "start").join(subroots, "tree")
    rows = rows.select("run", "siblings", "found", "subroot", F.posexplode("children").alias("slot", "leaf"))
    return rows.select(
        "leaf.doc_id",
        F.col("leaf.digest").alias("leaf"),
        "subroot",
        F.lit(manifest.root).alias("root"),
        F.concat(*rest, F.col("siblings")).alias("proof"),
        F.get("found", F.col("slot")).alias("folded"),
    )
