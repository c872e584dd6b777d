"""The corpus pipeline stage by stage, and the fixed folds and checks of the corpus jobs."""

from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from aerolake.llm import jobs
from aerolake.llm.encoding import default_tokenizer
from aerolake.llm.simhash import fingerprint
from tests.conftest import data_dir


def words_of(i: int, n: int = 40) -> str:
    """Made-up text; no two numbers give near copies."""
    return " ".join(f"w{crc32(f'{i}-{k}'.encode()) % 5000}" for k in range(n))


@pytest.fixture
def corpus(spark, tmp_path):
    """Documents whose extra columns are named like intermediate ones."""
    passage = " ".join(f"benchmark{k}" for k in range(30))
    texts = [words_of(i) for i in range(6)] + [words_of(0)] * 3 + [f"{words_of(7)} {passage} {words_of(8)}", passage, None, ""]
    rows = [(i, t, "en", "web", len(t or ""), f"row {i}", f"clean {i}", f"doc {i}") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row string, clean string, doc string")
    spark.createDataFrame([("item", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return docs, str(tmp_path)


def test_stages_keep_other_columns(spark, corpus):
    docs, folder = corpus
    for stage in (corpus_pipeline.keep_one_of_each_group, corpus_pipeline.cut_benchmark_passages):
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert all((r.row, r.clean, r.doc) == (f"row {r.doc_id}", f"clean {r.doc_id}", f"doc {r.doc_id}") for r in kept.collect())


def test_passages_are_cut_in_one_pass(spark, corpus):
    docs, folder = corpus
    kept = corpus_pipeline.cut_benchmark_passages(spark, docs, folder)
    got = {r.doc_id: r for r in kept.collect()}
    assert set(got) == set(range(13)) - {10}
    assert got[9].text.split() == f"{words_of(7)} {words_of(8)}".split() and got[9].n_chars == len(got[9].text)
    assert got[11].text is None and got[3].text == words_of(3)
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_whole_pipeline(spark):
    """What is packed comes from documents that no stage rejects, each complete."""
    folder = data_dir("sf0.01")
    packed = corpus_pipeline.run(spark, folder).collect()
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    ids = {r.doc_id for r in packed}
    assert 0 < len(ids) < len(docs) and ids <= set(docs)
    whole = [i for i in ids if sum(docs[i] == t for t in docs.values()) == 1][:20]
    tokenizer = Tokenizer.from_file(default_tokenizer("word_bpe_49k.json"))
    same = sum(sum(r.length for r in packed if r.doc_id == i) == len(tokenizer.encode(docs[i], add_special_tokens=False).ids) + 1 for i in whole)
    assert same >= 0.8 * len(whole)


def test_folds_and_scores(spark):
    folder = data_dir("sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    scored = jobs.quality_scores(spark, folder).collect()
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in scored)
    judged = [r.predicted == labels[r.doc_id] for r in scored if r.held_out and labels.get(r.doc_id) is not None]
    assert np.mean(judged) > 0.8

    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    named = jobs.languages(spark, folder).collect()
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in named)
    assert np.mean([r.lang_pred == langs[r.doc_id] for r in named if r.held_out and langs[r.doc_id]]) > 0.9


def test_token_checksums_come_from_the_library_ids(spark):
    folder = data_dir("sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for job, name, end in ((jobs.token_files, "byte_bpe_50k.json", 0), (jobs.packed_sequences, "word_bpe_49k.json", 1)):
        tokenizer = Tokenizer.from_file(default_tokenizer(name))
        for r in job(spark, folder).collect():
            ids = np.array([*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, end], "<u4")
            if job is jobs.packed_sequences:
                ids = ids[r.start : r.start + r.length]
            assert crc32(ids.tobytes()) == r.ids_crc32


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_contamination_equals_a_search_for_every_window(spark, name):
    folder = data_dir(name)

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    windows = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        item = words(r.text)
        for at in range(max(1, len(item) - 12) if item else 0):
            windows[tuple(item[at : at + 13])].add(str(r.item_id))
    expected = []
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        text, hit, items = words(r.text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(text) - size + 1):
                if found := windows.get(tuple(text[at : at + size])):
                    hit.update(range(at, at + size))
                    items |= found
        digest = sha256(",".join(sorted(items)).encode()).hexdigest()
        expected.append((r.doc_id, len(text), len(hit), len(items), digest, bool(hit) and 20 * len(hit) >= len(text)))
    got = jobs.benchmark_contamination(spark, folder).select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert sorted(map(tuple, got.collect())) == sorted(expected)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_near_duplicate_groups_equal_all_comparisons(spark, name):
    folder = data_dir(name)
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    prints = np.array([fingerprint((r.text or "").encode()) for r in docs], np.uint64)
    linked = np.bitwise_count(prints[:, None] ^ prints) <= 3
    ids = np.array([r.doc_id for r in docs])
    smallest = ids.copy()
    while (reached := np.where(linked, smallest, ids.max()).min(axis=1)).tolist() != smallest.tolist():
        smallest = reached
    expected = sorted((i, f"{p:016x}", c) for i, p, c in zip(ids.tolist(), prints.tolist(), smallest.tolist()))
    assert sorted(map(tuple, jobs.near_duplicate_groups(spark, folder).collect())) == expected


def test_shards_hold_every_document_once(spark):
    folder = data_dir("odd")
    texts = [(r.doc_id, (r.text or "").encode()) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    got = jobs.balanced_shards(spark, folder).collect()
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in got) == sorted((i, len(t) + 1, crc32(t)) for i, t in texts)
    slots, homes = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        homes[r.size, r.text_crc32].add(r.shard)
        assert r.law == "bytes" and r.grown_shard is None
    assert set(slots) <= set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_nearest_embeddings_score_the_original_vectors(spark):
    folder = data_dir("sf0.01")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    vectors = {r.vec_id: np.array(r.embedding, float) for r in rows if r.embedding and None not in r.embedding and any(r.embedding)}
    found = defaultdict(list)
    for r in sorted(jobs.nearest_embeddings(spark, folder).collect(), key=lambda r: (r.query_id, r.rank)):
        found[r.query_id].append(r)
        assert r.score == pytest.approx(float(vectors[r.query_id] @ vectors[r.vec_id]), rel=1e-12, abs=1e-12)
    assert set(found) == {i for i in vectors if i % 20 == 0}
    hits = []
    for query, got in found.items():
        best = sorted((i for i in vectors if i != query), key=lambda i: (-(vectors[query] @ vectors[i]), i))[:20]
        assert [r.rank for r in got] == list(range(1, 21)) and got == sorted(got, key=lambda r: (-r.score, r.vec_id))
        hits.append(len(set(best) & {r.vec_id for r in got}) / 20)
    assert np.mean(hits) >= 0.9
