"""The automaton finds exactly the windows that a search of every position finds."""

from __future__ import annotations

import random

import pytest

from aerolake.llm.contamination import PassageAutomaton, cut_passages, find_passages, in_parts, merged, search, share_automata, words


def _search(text, items, window):
    spans, found = [], set()
    for name, item in items:
        size = min(window, len(item))
        for k in range(len(item) - size + 1 if item else 0):
            for i in range(len(text) - size + 1):
                if text[i : i + size] == item[k : k + size]:
                    spans.append((i, i + size))
                    found.add(name)
    return merged(spans), found


def test_random_texts_over_few_words():
    rng = random.Random(5)
    for _ in range(400):
        window = rng.randint(1, 4)
        items = [(str(i), [b"%d" % rng.randint(0, 2) for _ in range(rng.randint(0, 7))]) for i in range(rng.randint(0, 5))]
        text = [b"%d" % rng.randint(0, 3) for _ in range(rng.randint(0, 25))]
        hits = list(PassageAutomaton.of(items, window).occurrences(text))
        assert (merged((a, b) for a, b, _ in hits), set().union(*(n for _, _, n in hits))) == _search(text, items, window)


@pytest.mark.parametrize("most_words", [1, 4, 9])
def test_parts_find_what_one_automaton_finds(most_words):
    rng = random.Random(most_words)
    for _ in range(100):
        window = rng.randint(1, 4)
        items = [(str(i), [b"%d" % rng.randint(0, 2) for _ in range(rng.randint(0, 12))]) for i in range(rng.randint(0, 5))]
        parts = list(in_parts(items, window, most_words))
        assert all(sum(len(w) for _, w in part) <= most_words + window - 1 for part in parts)
        texts = [b" ".join(b"%d" % rng.randint(0, 3) for _ in range(rng.randint(0, 40))) for _ in range(5)] + [None, b""]
        whole, several = [PassageAutomaton.of(items, window)], [PassageAutomaton.of(part, window) for part in parts]
        assert search(several, texts) == search(whole, texts)
        plain = [t and t.decode() for t in texts]
        assert cut_passages(several, plain) == cut_passages(whole, plain)


def test_tasks_load_the_parts_of_a_benchmark(spark):
    bench = spark.createDataFrame([(i, " ".join(f"w{i}x{k}" for k in range(40))) for i in range(6)], "item_id int, text string")
    shared = share_automata(bench, most_words=50)
    assert len(shared.names) == 6
    texts = [b" ".join(b"w%dx%d" % (i, k) for k in range(i, i + 20)) for i in range(7)]
    found = spark.sparkContext.parallelize(texts, 3).mapPartitions(lambda some: search(shared, list(some))).collect()
    assert [items for _, _, items in found] == [[str(i)] for i in range(6)] + [[]]


def test_words_fold_ascii_letters_only():
    assert words("The É-x9 ÀB,c_d".encode()) == [w.encode() for w in ("the", "É", "x9", "Àb", "c", "d")]


def test_odd_rows_get_defined_results(spark):
    passage = " ".join(f"w{i}" for i in range(15))
    docs = spark.createDataFrame(
        [(1, f"Before. {passage.upper()} after"), (2, None), (3, ""), (None, "short one"), (1, "short, ONE and more")], "doc_id long, text string"
    ).selectExpr("*", "'x' AS items", "1 AS n_words")
    bench = spark.createDataFrame([(7, passage), (8, None), (9, ""), (10, "short one"), (10, "short one")], "item_id long, text string")
    got = sorted((r.doc_id or 0, r.n_words, [(s["first"], s["after"]) for s in r.spans], r["items"]) for r in find_passages(docs, bench).collect())
    assert got == [(0, 2, [(0, 2)], ["10"]), (1, 4, [(0, 2)], ["10"]), (1, 17, [(1, 16)], ["7"]), (2, 0, [], []), (3, 0, [], [])]
    assert all(not r.spans for r in find_passages(docs, bench.limit(0)).collect())
