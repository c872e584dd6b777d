"""Language of a text by unigram models over pieces of a public vocabulary.

Each language has a probability for every piece.  A word can be cut into pieces in many ways; a
forward pass adds up the probabilities of all of them, so no single segmentation is chosen.  The
piece probabilities come from expectation maximisation over the words of labelled documents.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from aerolake.llm.words import hash_share, letter_words

UNDETERMINED = "und"
#: Documents of each language that the piece probabilities are estimated from.
DOCUMENTS_PER_LANGUAGE = 1500
ROUNDS = 2
_START = "▁"
#: Longer runs of letters are scored one by one, with rescaling.  Training takes them in parts of this length.
_LONGEST_WORD = 24
_LETTERS_AT_ONCE, _RESCALE_EVERY = 4096, 16
_KEEP_WORDS = 800_000
_WORDS_AT_ONCE, _TEXTS_AT_ONCE = 4096, 1024
#: Pseudo-count of every piece in every language.
_SMOOTHING = 0.05


class PieceModel(dict):
    """Piece probabilities of each language; as a dict, row numbers of the words scored so far."""

    def __init__(self, pieces: list[str], languages: list[str], probabilities: np.ndarray):
        super().__init__()
        self.pieces, self.languages = pieces, languages
        # Two more rows: what is no piece, and a letter that is no piece of its own.
        least = probabilities.min(axis=0, initial=1e-6, keepdims=True) / 10
        self.probabilities = np.vstack([probabilities, np.zeros_like(least), least])
        self.scores = np.zeros((0, len(languages)))
        self.by_length = {}
        for size in range(1, max(map(len, pieces), default=0) + 1):
            rows = [i for i, piece in enumerate(pieces) if len(piece) == size]
            keys = self._grown(_letters([pieces[i] for i in rows]))[-1][:, 0] if rows else np.zeros(0, np.uint64)
            order = np.argsort(keys)
            self.by_length[size] = keys[order], np.array(rows, np.int64)[order]

    def __reduce__(self):
        return PieceModel, (self.pieces, self.languages, self.probabilities[:-2])

    @staticmethod
    def _grown(letters: np.ndarray, most: int = 1 << 30) -> list[np.ndarray]:
        """Hashes of all runs of 1, 2, ... letters, by their start."""
        runs = [letters.astype(np.uint64)]
        for size in range(2, min(most, letters.shape[1]) + 1):
            runs.append(runs[-1][:, :-1] * np.uint64(0x9E3779B97F4A7C15) + letters[:, size - 1 :])
        return runs

    def cuts(self, words: list[str]) -> list[np.ndarray]:
        """For words of one length: the piece of each size (list) of every word (rows) at each start."""
        found = []
        for size, runs in enumerate(self._grown(_letters(words), len(self.by_length)), 1):
            keys, rows = self.by_length[size]
            piece = np.full(runs.shape, len(self.pieces) + (size == 1))
            if len(keys):
                at = np.minimum(np.searchsorted(keys, runs), len(keys) - 1)
                piece = np.where(keys[at] == runs, rows[at], piece)
            found.append(piece)
        return found or [np.full((len(words), len(words[0])), len(self.pieces) + 1)]

    def forward(self, cuts: list[np.ndarray]) -> list[np.ndarray]:
        """Probability of every prefix of the words in each language, over all ways to cut it."""
        words, length = cuts[0].shape
        total = [np.ones((words, len(self.languages)))]
        for end in range(1, length + 1):
            total.append(sum(total[end - k] * self.probabilities[cuts[k - 1][:, end - k]] for k in range(1, min(end, len(cuts)) + 1)))
        return total

    def score_long(self, word: str) -> np.ndarray:
        """Log probability of one word of any length in each language, over all ways to cut it.

        Only the places that a piece can reach from here are kept, and scaled up as they fall.
        """
        sizes = max(1, len(self.by_length))
        ahead, log = np.zeros((sizes + 1, len(self.languages))), np.zeros(len(self.languages))
        ahead[0] = 1
        for at in range(0, len(word), _LETTERS_AT_ONCE):
            here = min(_LETTERS_AT_ONCE, len(word) - at)
            pieces = np.full((sizes, here), len(self.pieces))
            for row, cut in zip(pieces, self.cuts([word[at : at + here + sizes - 1]])):
                row[: cut.shape[1]] = cut[0, :here]
            share = self.probabilities[pieces]
            for start in range(here):
                ahead[1:] += ahead[0] * share[:, start]
                ahead[:-1] = ahead[1:]
                ahead[-1] = 0
                if start % _RESCALE_EVERY == 0:
                    scale = ahead.max(axis=0)
                    ahead /= scale
                    log += np.log(scale)
        return log + np.log(ahead[0])

    def learn(self, words: set[bytes]) -> None:
        """Score words that are not known yet, all those of one length together."""
        same_length, long = defaultdict(list), []
        for row, word in enumerate(words, len(self)):
            self[word] = row
            if letters := letters_of(word):
                (long if len(letters) > _LONGEST_WORD else same_length[len(letters)]).append((_START + letters, row))
        self.scores = np.concatenate([self.scores, np.zeros((len(words), len(self.languages)))])
        for word, row in long:
            self.scores[row] = self.score_long(word)
        for some in same_length.values():
            for at in range(0, len(some), _WORDS_AT_ONCE):
                spelling, rows = zip(*some[at : at + _WORDS_AT_ONCE])
                np.add.at(self.scores, list(rows), np.log(self.forward(self.cuts(list(spelling)))[-1]))

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The likeliest language of each whole text and its probability against the others."""
        found, out = [letter_words(t) for t in texts], []
        new = set().union(*found) - self.keys()
        if len(self) + len(new) > _KEEP_WORDS:
            self.clear()
            self.scores, new = self.scores[:0], set().union(*found)
        self.learn(new)
        for text, words in zip(texts, found):
            if not text or not self.languages or next(filter(str.isalpha, text), None) is None:
                out.append((UNDETERMINED, 0.0))
                continue
            total = self.scores[np.fromiter(map(self.__getitem__, words), np.int64, len(words))].sum(axis=0)
            best = int(total.argmax())
            out.append((self.languages[best], float(1 / np.exp(total - total[best]).sum())))
        return out


def _letters(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row for each."""
    return np.array(words).view(np.uint32).reshape(len(words), -1)


def letters_of(word: bytes) -> str:
    return "".join(filter(str.isalpha, word.decode()))


def spelled(word: bytes) -> list[str]:
    """The word's letters behind a start mark, long runs in parts; nothing if it has no letter."""
    letters = letters_of(word)
    return [_START + letters[i : i + _LONGEST_WORD] for i in range(0, len(letters), _LONGEST_WORD)]


def vocabulary(path: str) -> list[str]:
    """Pieces of letters only, with or without the start mark, that lower-cased text can hold."""
    model = SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return sorted({p for p in pieces if (p.removeprefix(_START) or "a").isalpha() and p == p.lower()})


def train(docs: DataFrame, vocabulary_path: str, folder: str, per_language: int = DOCUMENTS_PER_LANGUAGE) -> PieceModel:
    """Estimate piece probabilities from the ``text`` and non-null ``lang`` of ``docs``.

    About ``per_language`` documents of each language take part, chosen by a hash of their id.
    Their counted words are stored below ``folder``; each round runs over them in parallel.
    """
    known = docs.filter("lang IS NOT NULL AND text IS NOT NULL")
    available = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages, chosen = sorted(available), F.lit(False)
    for name in languages:
        chosen |= (F.col("lang") == name) & hash_share("doc_id", per_language, available[name])
    counted = known.filter(chosen).select("lang", "text").mapInArrow(_count_words, "lang string, word binary, n long")
    counted.groupBy("lang", "word").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/words")
    words = docs.sparkSession.read.parquet(f"{folder}/words")

    pieces = vocabulary(vocabulary_path)
    model = PieceModel(pieces, languages, np.full((len(pieces), len(languages)), 1 / len(pieces)))
    for _ in range(ROUNDS if languages else 0):
        expected = np.full((len(pieces), len(languages)), _SMOOTHING)
        sums = words.repartition("word").mapInArrow(partial(_expect, model=model), "piece int, language int, n double")
        for r in sums.groupBy("piece", "language").agg(F.sum("n").alias("n")).toLocalIterator():
            expected[r.piece, r.language] += r.n
        model = PieceModel(pieces, languages, expected / expected.sum(axis=0))
    return model


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: defaultdict[str, Counter] = defaultdict(Counter)
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            counts[lang].update(letter_words(text))
    for lang, words in counts.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(words), pa.string()), pa.array(words.keys(), pa.binary()), pa.array(words.values(), pa.int64())], ["lang", "word", "n"]
        )


def _expect(batches: Iterator[pa.RecordBatch], model: PieceModel) -> Iterator[pa.RecordBatch]:
    """How often each piece is expected in the counted words, over all ways to cut them."""
    expected, parts = np.zeros((len(model.probabilities), len(model.languages))), defaultdict(list)
    for batch in batches:
        for lang, coded, n in zip(*(batch.column(c).to_pylist() for c in ("lang", "word", "n"))):
            for word in spelled(coded):
                parts[lang, len(word)].append((word, n))
    for (lang, length), some in parts.items():
        k = model.languages.index(lang)
        for at in range(0, len(some), _WORDS_AT_ONCE):
            words, n = zip(*some[at : at + _WORDS_AT_ONCE])
            cuts = model.cuts(list(words))
            before = [total[:, k] for total in model.forward(cuts)]
            behind, p = [np.ones(len(words))], model.probabilities[:, k]
            for start in range(length - 1, -1, -1):
                sizes = range(1, min(length - start, len(cuts)) + 1)
                behind.insert(0, sum(p[cuts[size - 1][:, start]] * behind[size - 1] for size in sizes))
            for size, pieces in enumerate(cuts, 1):
                for start in range(length - size + 1):
                    held = before[start] * p[pieces[:, start]] * behind[start + size] * n / before[-1]
                    expected[:, k] += np.bincount(pieces[:, start], held, len(p))
    piece, language = np.nonzero(expected[: len(model.pieces)])
    columns = [piece.astype(np.int32), language.astype(np.int32), expected[piece, language]]
    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["piece", "language", "n"])


def predict_language(docs: DataFrame, model: PieceModel, *keep: str | Column) -> DataFrame:
    """``lang_pred`` and ``score`` of every row's whole text, beside the columns to keep."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for some in texts:
            parts = (some.iloc[at : at + _TEXTS_AT_ONCE].tolist() for at in range(0, len(some), _TEXTS_AT_ONCE))
            yield pd.DataFrame([row for part in parts for row in shared.value.predict(part)], columns=["lang_pred", "score"])

    found = F.pandas_udf(predict, "lang_pred string, score double")
    return docs.select(*keep, found("text").alias("found")).select("*", "found.*").drop("found")
