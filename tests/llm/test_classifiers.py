"""Language, quality and toxicity models on texts that the tests make up."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolake.llm import language, quality, toxicity
from aerolake.llm.encoding import default_tokenizer
from aerolake.llm.logistic import fit_logistic

SYLLABLES = {"xa": ["the", "ing", "tion", "er", "and"], "xb": ["der", "ung", "sch", "ein", "ü"], "xc": ["que", "eau", "é", "les", "oi"]}


def _prose(rng, lang, words=60, longest=3):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, longest))) for _ in range(words)) + "."


def _all_cuts(word, p):
    """Sum over every way to cut a word, by recursion."""
    if not word:
        return 1.0
    return sum(p.get(word[:k], 1e-7 if k == 1 else 0.0) * _all_cuts(word[k:], p) for k in range(1, len(word) + 1))


def test_forward_pass_sums_every_segmentation():
    pieces = ["▁", "a", "ab", "b", "▁a", "bab", "é"]
    share = np.array([[0.2, 0.1], [0.1, 0.2], [0.2, 0.1], [0.1, 0.1], [0.2, 0.3], [0.1, 0.1], [0.1, 0.1]])
    model = language.PieceModel(pieces, ["x", "y"], share)
    model.probabilities[-1] = 1e-7
    for word in ("▁abab", "▁zéab", "▁bbba"):
        total = model.forward(model.cuts([word, word]))[-1]
        for k in range(2):
            assert total[:, k] == pytest.approx(_all_cuts(word, dict(zip(pieces, share[:, k]))), rel=1e-9)


@pytest.mark.parametrize("length", [1, 5, 30, 500, 9001])
def test_long_runs_of_letters_are_scored_over_every_segmentation(length):
    """Against exact fractions, which do not underflow."""
    rng = random.Random(length)
    pieces = ["a", "ab", "b", "bab", "▁a"]
    share = np.array([[0.2, 0.1], [0.1, 0.2], [0.2, 0.1], [0.1, 0.1], [0.2, 0.3]])
    model = language.PieceModel(pieces, ["x", "y"], share)
    word = "▁" + "".join(rng.choices("abz", [5, 5, 1], k=length))
    for k in range(2):
        p = dict(zip(pieces, (Fraction(x) for x in share[:, k])))
        total = [Fraction(1)]
        for end in range(1, len(word) + 1):
            cuts = ((total[-n], word[end - n : end]) for n in range(1, min(3, end) + 1))
            total.append(sum(t * p.get(c, Fraction(model.probabilities[-1, k]) if len(c) == 1 else 0) for t, c in cuts))
            # Doubles hold 53 bits; a few hundred are exact enough and keep this fast.
            total[-1] = Fraction(total[-1].numerator >> (cut := max(0, total[-1].numerator.bit_length() - 300)), 1) * Fraction(2) ** cut / total[-1].denominator
        exact = math.log(total[-1].numerator) - math.log(total[-1].denominator)
        assert model.score_long(word)[k] == pytest.approx(exact, rel=1e-9)


def test_language_of_unseen_texts(spark, tmp_path):
    rng = random.Random(1)
    rows = [(i, _prose(rng, lang := rng.choice(list(SYLLABLES))), lang) for i in range(120)]
    odd = [(1000, None, "xa"), (1001, "", "xa"), (1002, "12 | 34 !!", None), (None, "ung" * 500 + " schein", None), (1003, _prose(rng, "xc"), None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = language.train(docs.filter("doc_id % 3 > 0"), default_tokenizer("piece_bpe_32k.model"), str(tmp_path / "a"))
    found = {r.doc_id: r for r in language.predict_language(docs, model, "doc_id").collect()}
    assert all(found[i].lang_pred == lang and 0 <= found[i].score <= 1 for i, _, lang in rows)
    assert [found[i].lang_pred for i in (1000, 1001, 1002, None, 1003)] == ["und", "und", "und", "xb", "xc"]
    empty = language.train(docs.limit(0), default_tokenizer("piece_bpe_32k.model"), str(tmp_path / "b"))
    assert {r.lang_pred for r in language.predict_language(docs, empty, "doc_id").collect()} == {"und"}


def test_quality_of_unseen_texts(spark):
    rng = random.Random(2)
    spoil = [str.upper, lambda t: t.replace(" ", " | "), lambda t: t.replace(" ", "### "), lambda t: " ".join(t.split()[:2] * 30)]
    rows = [(i, _prose(rng, "xa") if i % 3 else rng.choice(spoil)(_prose(rng, "xa"))) for i in range(400)]
    docs = spark.createDataFrame([*rows, (None, None), (900, "")], "doc_id long, text string").withColumns({"lang": F.lit("xa"), "quality": F.lit("x")})
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, _ in rows if i < 250] + [(5000, 1), (3, None)], "doc_id long, quality int")
    scored = docs.select("doc_id", quality.quality_score(quality.train(docs, labels), docs).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    unseen = [(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in scored if r.doc_id is not None and 250 <= r.doc_id < 400]
    assert np.mean(unseen) > 0.95
    none = docs.select(quality.quality_score(quality.train(docs, labels.limit(0)), docs).alias("score")).distinct().collect()
    assert [r.score for r in none] == [0.5]


def test_fit_is_the_same_with_more_columns_than_rows():
    """Columns without a value change nothing, but make the system larger than the number of rows."""
    rng = np.random.default_rng(5)
    x, n = rng.integers(0, 2, (40, 12)).astype(float), rng.integers(1, 4, 40)
    y = (x[:, 0] + x[:, 1] * rng.random(40) > 0.7).astype(float)
    wide = fit_logistic(np.hstack([x, np.zeros((40, 60))]), y, n)
    assert np.delete(wide, slice(12, 72)) == pytest.approx(fit_logistic(x, y, n), abs=1e-6)
    assert not wide[12:72].any()


def test_toxicity_of_unseen_texts(spark):
    """Invented insults stand for toxic words; three of them in a long text are enough."""
    rng = random.Random(3)
    insults = {"xa": ["blorgh", "snarkwit"], "xb": ["grumpfling", "grumpfheit"]}
    rows = []
    for i in range(1200):
        words = _prose(rng, lang := rng.choice(list(insults)), rng.randint(30, 600), 6).split()
        for _ in range(3 * (i % 4 == 0)):
            words.insert(rng.randrange(len(words)), rng.choice(insults[lang]))
        rows.append((i, " ".join(words), lang))
    docs = spark.createDataFrame([*rows, (None, None, None), (900, "", "xa")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _, _ in rows if i < 1000], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    assert model.categories == ["toxic_xa", "toxic_xb", "toxic"]
    found = {r.doc_id: r.p for r in docs.select("doc_id", toxicity.toxicity(model, docs).alias("p")).collect()}
    assert all((found[i][-1] >= 0.5) == (i % 4 == 0) for i in range(1000, 1200))
    assert found[None][-1] < 0.5 and found[900][-1] < 0.5
    none = toxicity.train(docs, labels.filter("toxic = 0"))
    assert docs.select(toxicity.toxicity(none, docs).alias("p")).filter("p[0] > 0.01").count() == 0


@pytest.mark.parametrize(("toxic", "other", "insults", "held"), [(1500, 3000, 100, 1), (11, 75, 4, 2)])
def test_rare_insults_and_small_tables(spark, toxic, other, insults, held):
    """Made-up insults that no clean document holds: each in 1% of many toxic documents, or in half of a few."""
    rng = random.Random(4)
    names = ["".join(rng.choices("bdfgklmnprtvz", k=9)) for _ in range(insults)]
    rows = []
    for i in range(toxic + other + insults):
        abuse = [names[(i + k) % insults] for k in range(held)] if i < toxic or i >= toxic + other else []
        rows.append((i, " ".join([_prose(rng, "xa", 30, 6), *abuse]), "xa"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < toxic)) for i in range(toxic + other)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    found = {r.doc_id for r in docs.select("doc_id", toxicity.toxicity(model, docs).alias("p")).filter("element_at(p, -1) >= 0.5").collect()}
    assert found == {i for i, _, _ in rows if i < toxic or i >= toxic + other}
