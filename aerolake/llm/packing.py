"""Packing of documents into training sequences of a fixed number of tokens.

Each document's ids are cut only if they exceed the capacity.  The pieces are dealt into groups
of bounded size.  Every group starts from a best-fit packing and improves it by a swap-based
local search; what its emptiest sequences hold is packed once more across all groups.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.encoding import shared_encoder

CAPACITY = 4096
#: Pieces that one task packs together.
GROUP_PIECES = 50_000

_PIECES = "row long, doc_id long, piece int, start long, length long, ids binary"
_PLACES = "row long, piece int, length long, sequence_id long, offset long, emptiest boolean"


def store_pieces(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, capacity: int = CAPACITY, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Ids of every document and ``end_id``, cut into pieces of at most ``capacity`` tokens and
    stored at ``path``.  A null or empty text is the end id alone; repeated rows stay apart by ``row``."""
    (
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")
        )
        .mapInArrow(partial(_cut, tokenizer=tokenizer, end_id=end_id, capacity=capacity), _PIECES)
        .write.option("compression", "zstd")
        .parquet(path)
    )
    return docs.sparkSession.read.parquet(path)


def _cut(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    encoder, end, most = shared_encoder(tokenizer), np.array([end_id], "<u4").tobytes(), 4 * capacity
    for batch in batches:
        for first in range(0, batch.num_rows, 1024):
            some, out = batch.slice(first, 1024), []
            for row, doc_id, text in zip(*(some.column(i).to_pylist() for i in range(3))):
                ids = encoder.encode(text) + end
                for k, at in enumerate(range(0, len(ids), most)):
                    piece = ids[at : at + most]
                    out.append((row, doc_id, k, at // 4, len(piece) // 4, piece))
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            names = ["row", "doc_id", "piece", "start", "length", "ids"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)


def place_pieces(pieces: DataFrame, path: str, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Sequence and offset of every stored piece (``row``, ``piece``, ``length``).

    Sequences that end up emptiest in their group are opened again and packed together, until
    one group holds them all.  Each level's places are stored below ``path``.
    """
    spark, left, kept, level = pieces.sparkSession, pieces.select("row", "piece", "length"), [], 0
    while True:
        groups = -(-left.count() // group_pieces) or 1
        last = groups == 1
        pack = partial(_pack_group, capacity=capacity, level=level, reopen=not last)
        (
            left.withColumn("group", F.pmod(F.xxhash64("row", "piece", F.lit(level)), F.lit(groups)))
            .groupBy("group")
            .applyInPandas(pack, _PLACES)
            .write.parquet(f"{path}/level={level}")
        )
        placed = spark.read.schema(_PLACES).parquet(f"{path}/level={level}")
        kept.append(placed.filter("NOT emptiest").drop("emptiest", "length"))
        if last:
            break
        left, level = placed.filter("emptiest").select("row", "piece", "length"), level + 1
    out = kept[0]
    for k in kept[1:]:
        out = out.unionByName(k)
    return out


def _pack_group(key: tuple, rows: pd.DataFrame, capacity: int, level: int, reopen: bool) -> pd.DataFrame:
    rows = rows.sort_values(["length", "row", "piece"], ascending=[False, True, True])
    sizes = rows["length"].tolist()
    bins = pack(sizes, capacity)
    number, offset, emptiest = (np.zeros(len(sizes), np.int64) for _ in range(3))
    fill = [sum(sizes[i] for i in b) for b in bins]
    #: Free space that a joint packing of all groups may save.
    open_again = sorted(range(len(bins)), key=fill.__getitem__)[: max(2, len(bins) // 200)] if reopen else []
    open_again = {b for b in open_again if fill[b] < capacity}
    for b, items in enumerate(bins):
        at = 0
        for i in items:
            number[i], offset[i], emptiest[i] = b, at, b in open_again
            at += sizes[i]
    first = ((level << 31) + int(key[0])) << 24
    return pd.DataFrame(
        {
            "row": rows["row"].to_numpy(), "piece": rows["piece"].to_numpy(), "length": rows["length"].to_numpy(),
            "sequence_id": first + number, "offset": offset, "emptiest": emptiest.astype(bool),
        }
    )


def pack(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers, none over capacity: best fit of the given order, then local search."""
    return _search(sizes, _best_fit(sizes, capacity), capacity)


def _best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Each item goes to the fullest bin that has room.  ``gaps`` has bit g set if a bin has room for g."""
    bins: list[list[int]] = []
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    gaps = 0
    for i, size in enumerate(sizes):
        if fitting := gaps >> size:
            gap = size + (fitting & -fitting).bit_length() - 1
            b = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps ^= 1 << gap
        else:
            b, gap = len(bins), capacity
            bins.append([])
        bins[b].append(i)
        by_gap[gap - size].append(b)
        gaps |= 1 << gap - size
    return bins


def _search(sizes: list[int], bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Empty one underfull bin after another into the gaps of fuller ones.

    An exchange gives the fuller bin one or two items for none, one or two of its own that are
    smaller together, so the fuller bin gets fuller and the sum of squared fills grows.  The
    search ends when the gaps together cannot hold another bin, or a pass empties none.
    """
    fill = [sum(sizes[i] for i in b) for b in bins]
    while True:
        order = sorted((b for b in range(len(bins)) if 0 < fill[b] < capacity), key=fill.__getitem__)
        spare = sum(capacity - fill[b] for b in order) // capacity
        emptied = 0
        for donor in order[: 2 * spare]:
            for other in reversed(order):
                while 0 < fill[donor] <= fill[other] < capacity and other != donor:
                    given, taken, gain = _exchange(sizes, bins[donor], bins[other], capacity - fill[other])
                    if not gain:
                        break
                    bins[donor] = [i for i in bins[donor] if i not in given] + list(taken)
                    bins[other] = [i for i in bins[other] if i not in taken] + list(given)
                    fill[donor] -= gain
                    fill[other] += gain
                if not fill[donor]:
                    emptied += 1
                    break
        if not emptied:
            return [b for b in bins if b]


def _sums(sizes: list[int], items: list[int]) -> dict[int, tuple[int, ...]]:
    """One or two of the items for every total that they can have.

    Items of equal size are alike, so two of each are enough, and a bin has few different sizes.
    """
    alike: dict[int, list[int]] = {}
    for i in items:
        if len(same := alike.setdefault(sizes[i], [])) < 2:
            same.append(i)
    some = [i for same in alike.values() for i in same]
    return {sizes[i] + sizes[j]: (i, j) for i, j in combinations(some, 2)} | {sizes[i]: (i,) for i in some}


def _exchange(sizes: list[int], donor: list[int], other: list[int], gap: int) -> tuple[tuple[int, ...], tuple[int, ...], int]:
    """The exchange that fills most of the gap: what the donor gives, what it takes, and the gain."""
    best: tuple[tuple[int, ...], tuple[int, ...], int] = (), (), 0
    back = {0: ()} | _sums(sizes, other)
    totals = sorted(back)
    for out, given in _sums(sizes, donor).items():
        # The least that has to come back for the rest to fit.
        size = totals[at] if (at := bisect_left(totals, out - gap)) < len(totals) else out
        if out - size > best[2]:
            best = given, back[size], out - size
            if best[2] == gap:
                break
    return best
