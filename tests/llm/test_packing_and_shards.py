"""Packed sequences hold every token once; shards are even and keep equal texts together."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from aerolake.llm.encoding import default_tokenizer
from aerolake.llm.packing import _exchange, pack, place_pieces, store_pieces
from aerolake.llm.sharding import deal_into_shards, least_loaded


def test_bins_hold_every_item_once():
    rng = random.Random(3)
    for _ in range(100):
        sizes = sorted((rng.randint(1, 100) for _ in range(rng.randint(0, 60))), reverse=True)
        bins = pack(sizes, 100)
        assert sorted(i for b in bins for i in b) == list(range(len(sizes)))
        assert all(sum(sizes[i] for i in b) <= 100 for b in bins)


def test_local_search_beats_best_fit():
    # Best fit pairs 6 with 4 and strands the threes; exchanges give the perfect three bins.
    assert len(pack([6, 5, 5, 4, 4, 3, 3], 10)) == 3


def _fewest(sizes, capacity):
    """Fewest bins, by trying every bin for every item."""
    best = len(sizes)

    def place(k, free):
        nonlocal best
        if len(free) >= best:
            return
        if k == len(sizes):
            best = len(free)
            return
        for b in {room: b for b, room in enumerate(free) if room >= sizes[k]}.values():
            place(k + 1, free[:b] + [free[b] - sizes[k]] + free[b + 1 :])
        place(k + 1, [*free, capacity - sizes[k]])

    place(0, [])
    return best


def test_few_items_need_hardly_more_than_the_fewest_bins():
    rng = random.Random(6)
    more = []
    for _ in range(150):
        sizes = sorted((rng.randint(1, 12) for _ in range(rng.randint(1, 10))), reverse=True)
        more.append(len(pack(sizes, 15)) - _fewest(sizes, 15))
    assert max(more) <= 1 and sum(more) <= 3


def test_exchanges_reach_every_total_of_two_items():
    """Against all exchanges, in bins with more items than a search of the largest and smallest would see."""
    rng = random.Random(9)
    for _ in range(200):
        sizes = [rng.randint(1, 40) for _ in range(40)]
        donor, other, gap = list(range(rng.randint(1, 20))), list(range(20, rng.randint(21, 40))), rng.randint(1, 30)
        totals = [{sum(sizes[i] for i in c) for n in (1, 2) for c in combinations(b, n)} for b in (donor, other)]
        expected = max((out - back for out in totals[0] for back in totals[1] | {0} if out - back <= gap), default=0)
        given, taken, gain = _exchange(sizes, donor, other, gap)
        assert gain == max(0, expected) == sum(sizes[i] for i in given) - sum(sizes[i] for i in taken)


def test_sequences_give_back_every_document(spark, tmp_path):
    rows = [(i, "some words " * (i % 37)) for i in range(300)] + [(None, "no id"), (500, None), (3, "twice"), (501, "long text " * 400)]
    path = default_tokenizer("word_bpe_49k.json")
    pieces = store_pieces(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path / "pieces"), path, capacity=64)
    placed = place_pieces(pieces, str(tmp_path / "places"), capacity=64, group_pieces=100).join(pieces, ["row", "piece"]).collect()
    documents, sequences = defaultdict(dict), defaultdict(list)
    for r in placed:
        documents[r.row, r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    whole = Tokenizer.from_file(path)
    got = sorted((doc_id or -1, [x for _, ids in sorted(parts.items()) for x in ids]) for (_, doc_id), parts in documents.items())
    assert got == sorted((i or -1, whole.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in rows)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= 1.03 * sum(r.length for r in placed) / 64 + 1


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    pieces = store_pieces(docs, str(tmp_path / "pieces"), default_tokenizer("word_bpe_49k.json"))
    assert place_pieces(pieces, str(tmp_path / "places")).count() == 0
    assert deal_into_shards(docs, str(tmp_path / "shards")).count() == 0


def test_largest_go_to_the_least_loaded():
    assert least_loaded({1: 5, 2: 4, 3: 3, 4: 3, 5: 3}, 2) == {1: 0, 2: 1, 3: 1, 4: 0, 5: 1}


def test_shards_are_even_and_keep_equal_texts_together(spark, tmp_path):
    rng = random.Random(8)
    rows = [(i, "x" * rng.randint(0, 300)) for i in range(4000)] + [(None, None), (1, None)]
    got = deal_into_shards(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'a' AS shard"), str(tmp_path), 4).collect()
    shards, texts = defaultdict(list), defaultdict(set)
    for r in got:
        shards[r.shard].append(r)
        texts[r.size, r.text_crc32].add(r.shard)
    assert len(got) == len(rows) and all(len(s) == 1 for s in texts.values())
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    sizes = [sum(r.size for r in s) for s in shards.values()]
    assert max(sizes) - min(sizes) <= 2 * max(r.size for r in got)
