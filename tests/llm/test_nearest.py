"""The vector search against all exact products."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from aerolake.llm import nearest
from aerolake.llm.nearest import Cells, nearest_vectors


def _exact(rows, query, k):
    vectors = dict(rows)
    scored = [(-float((np.array(vectors[query], np.float32).astype(float) * np.array(v, np.float32).astype(float)).sum()), i) for i, v in rows if i != query]
    return [i for _, i in sorted(scored)[:k]]


def test_recall_on_vectors_of_different_lengths(spark):
    rng = np.random.default_rng(1)
    rows = [(i, (rng.standard_normal(24) * rng.uniform(0.5, 2)).tolist()) for i in range(3000)]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0, 10)
    got = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        assert r.rank == len(got.setdefault(r.query_id, [])) + 1
        got[r.query_id].append(r.vec_id)
    assert len(got) == 60 and all(len(v) == 10 for v in got.values())
    assert np.mean([len(set(v) & set(_exact(rows, q, 10))) / 10 for q, v in got.items()]) >= 0.9


def test_copies_ties_and_unusable_vectors(spark):
    nan = float("nan")
    rows = [(i, [1.0, 0.0]) for i in range(40)] + [(100, None), (101, [0.0, 0.0]), (102, [nan, 1.0]), (103, [None, 1.0]), (104, [1.0]), (105, [0.5, 0.5]), (None, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("list", F.lit("x"))
    found = nearest_vectors(vectors, F.col("vec_id") % 5 == 0, 3).collect()
    got = {q: [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] for q in (0, 5, 105)}
    assert got == {0: [(1, 1.0), (2, 1.0), (3, 1.0)], 5: [(0, 1.0), (1, 1.0), (2, 1.0)], 105: [(0, 0.5), (1, 0.5), (2, 0.5)]}
    assert {r.query_id for r in found} == {*range(0, 40, 5), 105}
    assert nearest_vectors(vectors.limit(0), F.lit(True)).count() == 0
    assert nearest_vectors(vectors.filter("vec_id = 0"), F.lit(True)).count() == 0


def test_repeated_ids_are_one_vector(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.standard_normal(8).tolist()) for i in range(60)]
    vectors = spark.createDataFrame([*rows, *rows, *rows[:5], (70, [9.0] * 8), (70, [8.0] * 8)], "vec_id long, embedding array<float>")
    found = sorted(nearest_vectors(vectors, F.col("vec_id") < 5, 10).collect(), key=lambda r: (r.query_id, r.rank))
    for query in range(5):
        got = [r for r in found if r.query_id == query]
        assert [r.rank for r in got] == list(range(1, 11))
        assert [r.vec_id for r in got] == _exact([*rows, (70, [(9.0 if sum(rows[query][1]) > 0 else 8.0)] * 8)], query, 10)


def test_split_lists_and_blocks_of_queries_lose_nothing(spark, monkeypatch):
    """With every list searched, next to nothing is missed, whatever the cells hold."""
    monkeypatch.setattr(nearest, "WANTED_RECALL", 1.0)
    monkeypatch.setattr(nearest, "LIST_VECTORS", 100)
    monkeypatch.setattr(nearest, "CELL_VALUES", 8 * 70)
    rng = np.random.default_rng(4)
    rows = [(i, (rng.standard_normal(8) * 0.2 + (i % 3 > 0)).tolist()) for i in range(900)]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 6 == 0, 5)
    got = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert len(got) == 150
    assert np.mean([len(set(v) & set(_exact(rows, q, 5))) / 5 for q, v in got.items()]) >= 0.99


def test_a_query_travels_once_to_each_cell():
    counts = np.array([10, 20, 250, 30, 0, 90, 15])
    cells = Cells(counts, 100)
    lists = np.repeat(np.arange(7), counts)
    cell = cells.of_vectors(lists, np.arange(len(lists)) * 20)
    assert np.bincount(cell).max() < 200 and len(set(cell[lists == 2])) == 3
    assert not set(cell[lists == 2]) & set(cell[lists != 2])

    near = np.array([[2, 0, 1, 3], [5, 6, 4, 0]])
    query, of, starts, there = cells.of_queries(near)
    assert len(set(zip(query, of))) == len(query)
    held = {(q, c): set(part) for q, c, part in zip(query, of, np.split(there, starts[1:]))}
    for q, wanted in enumerate(near):
        for one in wanted:
            assert all(one in held[q, c] for c in set(cell[lists == one]))
