"""Approximate search for the vectors with the largest inner product.

Vectors are dealt into lists around centres, and a query looks into the lists of its nearest
centres.  Within a list it reads rotated vectors in blocks of columns.  After each block the part
of the distance seen so far is tested: if, by the error bound of a random projection, the whole
distance exceeds that of neighbours already known, the vector is abandoned.  Those left are compared exactly,
on the original vectors and in double precision.

A task holds many lists, so a query travels once to each task that holds one of its lists, however
many these are.

One more column makes all vectors equally long, so that the smallest distance is the largest
inner product even if their lengths differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.sinks.paths import shared_root

NEAREST = 20
#: Vectors that the centres are fitted on, and vectors that a list aims at.
SAMPLE, LIST_VECTORS = 20_000, 1_000
MOST_LISTS = 4_096
#: Share of the true neighbours that a query's lists shall hold, measured within the sample.
WANTED_RECALL = 0.97
#: Vector components of either side that a task holds, and the fewest cells that lists are dealt into.
CELL_VALUES, FEWEST_CELLS = 4_000_000, 32
_COLUMNS = 16
#: Width of the test in standard errors of a partial distance.
_DOUBT = 2.1
#: Pairs of a query and a vector that are in memory together.
_PAIRS = 4_000_000
_FOUND = "query_id long, vec_id long, score double"


def usable(column: str) -> Column:
    """True for vectors without null or non-finite components that are not all zero."""
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False))


class ListIndex:
    """Centres of the lists, the rotation, and how many lists a query looks into."""

    def __init__(self, sample: np.ndarray, longest: float, lists: int, nearest: int, n: int):
        rng = np.random.default_rng(3)
        self.longest, self.sample = longest, sample.astype(np.float32)
        self.rotation = np.linalg.qr(rng.standard_normal((sample.shape[1] + 1,) * 2))[0]
        points = self.rotated(sample)
        self.centres = points[rng.choice(len(points), min(lists, len(points)), replace=False)]
        for _ in range(8):
            own = self.order(points, 1)[:, 0]
            sums = np.zeros_like(self.centres)
            np.add.at(sums, own, points)
            held = np.bincount(own, minlength=len(self.centres))
            self.centres = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], self.centres)
        # A query's first list has to fill its result, so lists with few of the n vectors go.
        filled = held * n / len(points) > 4 * nearest
        self.centres = self.centres[filled if filled.any() else slice(0, 1)]
        self.probes = self._probes(sample, points, rng.choice(len(sample), min(300, len(sample)), replace=False), nearest)

    def _probes(self, sample: np.ndarray, points: np.ndarray, asked: np.ndarray, nearest: int) -> int:
        """The fewest lists that hold the wanted share of the sample's true neighbours."""
        product = sample[asked] @ sample.T
        product[np.arange(len(asked)), asked] = -np.inf
        true = np.argsort(-product, axis=1)[:, : min(nearest, len(sample) - 1)]
        place = np.argsort(self.order(self.rotated(sample[asked], query=True), len(self.centres)), axis=1)
        needed = np.take_along_axis(place, self.order(points, 1)[:, 0][true], axis=1)
        return int(np.quantile(needed, WANTED_RECALL)) + 1 if needed.size else 1

    def rotated(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Vectors with the column that evens out their lengths (queries: zero), rotated."""
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
        return np.hstack([vectors, rest[:, None]]) @ self.rotation

    def bounds(self, queries: np.ndarray, nearest: int) -> np.ndarray:
        """A distance that at least ``nearest`` vectors besides the query itself keep: that of the
        sample's nearest ones.  Unbounded if the sample has too few."""
        if len(self.sample) <= nearest:
            return np.full(len(queries), np.inf, np.float32)
        product = queries.astype(np.float32) @ self.sample.T
        last = np.partition(product, -nearest - 1, axis=1)[:, -nearest - 1]
        return (self.longest**2 + (queries**2).sum(axis=1) - 2 * last) * (1 + 1e-5) + 1e-5

    def order(self, points: np.ndarray, lists: int) -> np.ndarray:
        """The nearest centres of every point, nearest first."""
        distance = (self.centres**2).sum(axis=1) - 2 * points @ self.centres.T
        if lists == 1:
            return distance.argmin(axis=1)[:, None]
        return np.argsort(distance, axis=1, kind="stable")[:, :lists]


class Cells:
    """Which lists a task holds together.

    Small lists share cells of less than twice ``size`` vectors; a larger list is split over cells of its own.
    """

    def __init__(self, counts: np.ndarray, size: int):
        self.parts = np.maximum(1, -(-counts // size))
        small = self.parts == 1
        shared = np.cumsum(np.where(small, counts, 0)) // size
        own = np.cumsum(np.where(small, 0, self.parts)) - self.parts
        self.first = np.where(small, shared, shared[-1] + 1 + own)

    def of_vectors(self, lists: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The cell of each vector, by its list and id."""
        mixed = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
        return self.first[lists] + mixed.astype(np.int64) % self.parts[lists]

    def of_queries(self, near: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every query (a row of ``near``, its lists) once for each cell that holds one of its lists.

        Returns the query and the cell, where its lists in that cell begin, and these lists.
        """
        lists = near.ravel()
        times = self.parts[lists]
        query = np.repeat(np.repeat(np.arange(len(near)), near.shape[1]), times)
        part = np.arange(len(query)) - np.repeat(np.cumsum(times) - times, times)
        lists = np.repeat(lists, times)
        cell = self.first[lists] + part
        order = np.lexsort((cell, query))
        query, cell, lists = query[order], cell[order], lists[order]
        starts = np.flatnonzero(np.r_[True, (query[1:] != query[:-1]) | (cell[1:] != cell[:-1])])
        return query[starts], cell[starts], starts, lists


def nearest_vectors(vectors: DataFrame, queries: Column, nearest: int = NEAREST) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the nearest other rows of every row for
    which ``queries`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``.  Unusable vectors and those of another length
    than most take no part.  Ties go to the smaller id.  Rows with the same id are one vector, found
    once and with one result; if their embeddings differ, the largest product counts.  Of equal vectors only the ids that can be
    in a result are searched, so a very common vector costs no more than others.
    """
    spark = vectors.sparkSession
    shared_root(spark)
    good = vectors.filter(usable("embedding") & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), "embedding")
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    lengths = good.groupBy(F.size("embedding").alias("d")).agg(
        F.count("*").alias("n"), F.sqrt(F.max(square)).alias("longest"), F.count_if(queries).alias("asked")
    ).collect()
    if not lengths:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    most = max(lengths, key=lambda r: (r.n, r.d))
    good = good.filter(F.size("embedding") == most.d)
    copy = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    searched = good.withColumn("copy", copy).filter(F.col("copy") <= nearest + 1).drop("copy").distinct()

    chosen = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(min(1.0, SAMPLE / most.n) * (1 << 30)) + 1
    sample = np.array([r.embedding for r in good.filter(chosen).distinct().select("embedding").toLocalIterator()], np.float64).reshape(-1, most.d)
    if not len(sample):
        sample = np.array([good.first().embedding], np.float64)
    index = ListIndex(sample, most.longest, max(1, min(MOST_LISTS, most.n // LIST_VECTORS)), nearest, most.n)

    held = np.zeros(len(index.centres), np.int64)
    for r in _into_lists(searched, index).groupBy("list").count().collect():
        held[r["list"]] = r["count"]
    most_held = max(1, CELL_VALUES // most.d)
    cells = Cells(held, min(most_held, max(2 * LIST_VECTORS, most.n // FEWEST_CELLS)))
    query_blocks = max(1, -(-most.asked // most_held))
    points = _into_lists(searched, index, cells).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    asked = _to_cells(good.filter(queries).distinct(), index, cells)
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int"))
    found = (
        points.groupBy("cell", "block").cogroup(asked.groupBy("cell", "block"))
        .applyInPandas(partial(_scan_cell, index=index, nearest=nearest), _FOUND)
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def _into_lists(vectors: DataFrame, index: ListIndex, cells: Cells | None = None) -> DataFrame:
    """The list of every vector and, given ``cells``, its cell and the vector itself."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in _slices(batches):
            lists = index.order(index.rotated(_matrix(some.column("embedding"))), 1)[:, 0]
            columns = {"list": lists.astype(np.int32)}
            if cells:
                columns["cell"] = cells.of_vectors(lists, some.column("vec_id").to_numpy()).astype(np.int32)
                columns |= {c: some.column(c) for c in ("vec_id", "embedding")}
            yield pa.RecordBatch.from_pydict(columns)

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.mapInArrow(assign, "list int" + (f", cell int, vec_id long, embedding {kind}" if cells else ""))


def _to_cells(queries: DataFrame, index: ListIndex, cells: Cells) -> DataFrame:
    """Every query once for each cell with a list that it looks into: its lists there, and its nearest list."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in _slices(batches):
            near = index.order(index.rotated(_matrix(some.column("embedding")), query=True), index.probes)
            query, cell, starts, lists = cells.of_queries(near)
            yield pa.RecordBatch.from_pydict({
                "cell": cell.astype(np.int32),
                "lists": pa.ListArray.from_arrays(np.r_[starts, len(lists)].astype(np.int32), lists.astype(np.int32)),
                "nearest": near[query, 0].astype(np.int32),
                "vec_id": some.column("vec_id").take(pa.array(query)),
                "embedding": some.column("embedding").take(pa.array(query)),
            })

    kind = queries.schema["embedding"].dataType.simpleString()
    return queries.mapInArrow(assign, f"cell int, lists array<int>, nearest int, vec_id long, embedding {kind}")


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 2048) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _scan_cell(vectors: pd.DataFrame, queries: pd.DataFrame, index: ListIndex, nearest: int) -> pd.DataFrame:
    """The nearest vectors of one cell for each query, from the lists that it looks into."""
    out = [pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})]
    if vectors.empty or queries.empty:
        return out[0]
    vectors = vectors.sort_values("list", kind="stable")
    ids, original = vectors["vec_id"].to_numpy(), np.stack(vectors["embedding"])
    lists, starts, sizes = np.unique(vectors["list"], return_index=True, return_counts=True)
    repeated = len(np.unique(ids)) < len(ids)
    points = np.vstack([index.rotated(original[at : at + 4096].astype(np.float64)).astype(np.float32) for at in range(0, len(ids), 4096)])
    at_once = max(1, _PAIRS // max(sizes.max(), nearest * len(lists)))
    for first in range(0, len(queries), at_once):
        some = queries.iloc[first : first + at_once]
        asked, wanted = some["vec_id"].to_numpy(), np.stack(some["embedding"]).astype(np.float64)
        targets, bounds = index.rotated(wanted, query=True).astype(np.float32), index.bounds(wanted, nearest).astype(np.float32)
        looked = np.concatenate(some["lists"].to_numpy())
        looking = np.repeat(np.arange(len(some)), some["lists"].map(len))
        found = []
        for one, start, size in zip(lists, starts, sizes):
            rows = looking[looked == one]
            # The nearest list is compared in full, so every query gets a whole result.
            limits = np.where(some["nearest"].to_numpy()[rows] == one, np.inf, bounds[rows]).astype(np.float32)
            q, x = _scan_columns(points[start : start + size], targets[rows], limits)
            q, x = rows[q], x + start
            other = ids[x] != asked[q]
            q, x = q[other], x[other]
            score = np.zeros(len(q))
            for at in range(0, len(q), _PAIRS // 16):
                pair = slice(at, at + _PAIRS // 16)
                score[pair] = (original[x[pair]] * wanted[q[pair]]).sum(axis=1)
            best = _best(q, ids[x], score, nearest, repeated)
            found.append((q[best], ids[x[best]], score[best]))
        q, x, score = map(np.concatenate, zip(*found))
        best = _best(q, x, score, nearest, repeated)
        out.append(pd.DataFrame({"query_id": asked[q[best]], "vec_id": x[best], "score": score[best]}))
    return pd.concat(out, ignore_index=True)


def _best(q: np.ndarray, ids: np.ndarray, score: np.ndarray, nearest: int, repeated: bool) -> np.ndarray:
    """Places of each query's best scores, ties to the smaller id; a repeated id counts once."""
    order = np.lexsort((ids, -score, q))
    if repeated:
        order = order[~pd.DataFrame({"q": q[order], "id": ids[order]}).duplicated().to_numpy()]
    q = q[order]
    return order[np.arange(len(q)) - np.searchsorted(q, q) < nearest]


def _scan_columns(points: np.ndarray, targets: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a target and a point that no block of columns has ruled out.

    While many pairs are left, a block is one matrix product over all of them.
    """
    width, seen, pairs = points.shape[1], np.zeros((len(targets), len(points)), np.float32), None
    for at in range(0, width, _COLUMNS):
        x, t, read = points[:, at : at + _COLUMNS], targets[:, at : at + _COLUMNS], min(at + _COLUMNS, width)
        limit = bounds * read / width * (1 + _DOUBT / np.sqrt(read)) ** 2 if read < width else bounds
        if pairs is None:
            seen += (t**2).sum(axis=1)[:, None] + (x**2).sum(axis=1) - 2 * t @ x.T
            keep = seen <= limit[:, None]
            if keep.mean() < 0.1 or read == width:
                pairs, seen = np.nonzero(keep), seen[keep]
        else:
            seen = seen + ((x[pairs[1]] - t[pairs[0]]) ** 2).sum(axis=1)
            keep = seen <= limit[pairs[0]]
            pairs, seen = (pairs[0][keep], pairs[1][keep]), seen[keep]
    return pairs
