"""Near-duplicate groups, fingerprints and components against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from aerolake.llm.components import _large_star, connected_components
from aerolake.llm.simhash import fingerprint, linked_fingerprints, near_duplicates
from corpus_pipeline import keep_one_of_each_group


def _roots(n, links):
    root = list(range(n))

    def find(a):
        while root[a] != a:
            a = root[a]
        return a

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(a) for a in range(n)]


def test_fingerprint_counts_every_shingle():
    words = "a b c a b c a b c d É".split()
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(len(words) - 2)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert fingerprint(" A  b\tc a B c a b c\nd É ".encode()) == expected
    assert fingerprint(b"One two") == xxh64_intdigest(b"one two", 42)
    assert fingerprint(None) == fingerprint(b" \n") == 0


def test_components_of_paths_stars_and_loops(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 130)] + [(rng.randint(200, 299), rng.randint(200, 299)) for _ in range(70)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = _roots(300, links)
    assert all(got.get(i, i) == expected[i] for i in range(300))
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_neighbours_of_a_hot_node_are_spread_over_tasks(spark):
    """One node has a third of all links."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    links = spark.range(1, 200_001, numPartitions=8).select((F.col("id") + 1_000_000).alias("u"), F.when(F.col("id") % 3 == 0, 5).otherwise(F.col("id")).alias("v"))
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        starred = _large_star(links.checkpoint())
        found = {r.u: r.v for r in starred.collect()}
        plan = starred._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert len(found) == 200_000 and all(v == (5 if u % 3 == 1_000_000 % 3 else u - 1_000_000) for u, v in found.items())
    assert "skew=true" in plan


@pytest.mark.parametrize("dense", [False, True])
def test_links_join_what_brute_force_joins(spark, tmp_path, dense):
    """Made-up fingerprints: chains around a few centres, or one dense family among random ones."""
    rng = np.random.default_rng(4)
    points = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    copies = points[:1] if dense else points[:200]
    for _ in range(5 if dense else 3):
        copies = np.concatenate([copies, copies ^ (np.uint64(1) << rng.integers(0, 64, len(copies), dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, len(copies), dtype=np.uint64))])
    points = np.unique(np.concatenate([points, copies]))
    expected = _roots(len(points), zip(*np.nonzero(np.triu(np.bitwise_count(points[:, None] ^ points) <= 3, 1))))
    table = spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "fingerprint long")
    at = {int(p): i for i, p in enumerate(points.view(np.int64))}
    links = [(at[r.fingerprint], at[r.near]) for r in linked_fingerprints(table, str(tmp_path)).collect()]
    assert _roots(len(points), links) == expected


def test_documents_get_the_smallest_id_of_their_group(spark, tmp_path):
    text = " ".join(f"word{i}" for i in range(400))
    docs = spark.createDataFrame([(5, text), (3, text.upper()), (9, "other words here"), (None, text), (2, None), (7, ""), (9, "other words here")], "doc_id long, text string")
    got = near_duplicates(docs.withColumn("fingerprint", F.lit("x")), str(tmp_path / "a")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 3), (2, 2), (3, 3), (5, 3), (7, 2), (9, 9), (9, 9)]
    assert near_duplicates(docs.limit(0), str(tmp_path / "b")).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(300)) for name in ("north", "east", "south", "west"))
    rows = [(1, a), (1, a), (2, b), (3, b), (3, c), (None, d), (None, d), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, a), (2, b), (3, c), (0, d)])
