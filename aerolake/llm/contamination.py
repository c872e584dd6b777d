"""Passages of a benchmark that occur in training texts.

Benchmark items, as lower-cased words, go into a generalised suffix automaton.  A text
is streamed through it word by word; the automaton's state says how many of the last words
form a passage of some item.  As soon as that length reaches the window, the last words are an
occurrence.  The automaton's size follows the benchmark alone, never the corpus.

A large benchmark becomes several automata of bounded size.  They are built and used one after
the other, so neither the driver nor a task ever holds the whole benchmark.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from uuid import uuid4

import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.storage import make_folder, open_for_writing
from aerolake.sinks.paths import fresh_dir

WINDOW_WORDS = 13
#: A document is contaminated if at least one word in so many is part of a benchmark passage.
COVERAGE_ONE_IN = 20
#: Words of benchmark items in one automaton, which takes about 650 bytes for each.
AUTOMATON_WORDS = 250_000

#: Lower-cases ASCII letters and turns every other ASCII character but digits into a space.
#: All bytes of other characters stay, so they are parts of words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def words(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


@dataclass
class PassageAutomaton:
    """Generalised suffix automaton over the words of benchmark items.

    A window is ``window`` consecutive words of an item; an item with fewer words is one window.
    """

    window: int = WINDOW_WORDS
    next: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    numbers: dict[bytes, int] = field(default_factory=dict)
    #: Items that hold the state's passages, for states that hold a window's passage.
    items: dict[int, set[str]] = field(default_factory=dict)
    #: Whole items shorter than a window: state to (number of words, item ids).
    short: dict[int, tuple[int, set[str]]] = field(default_factory=dict)
    #: For every state, the nearest one on its way to the root (itself included) that is a whole short item.
    short_above: list[int] = field(default_factory=list)

    @classmethod
    def of(cls, items: Iterable[tuple[str, list[bytes]]], window: int = WINDOW_WORDS) -> PassageAutomaton:
        self, listed = cls(window), [(i, w) for i, w in items if w]
        for _, item in listed:
            last = 0
            for word in item:
                last = self._extend(last, self.numbers.setdefault(word, len(self.numbers)))
        for name, item in listed:
            state = matched = 0
            for word in item:
                state, matched = self.step(state, matched, self.numbers[word])
                if matched >= window:
                    self.items.setdefault(self.window_state(state), set()).add(name)
            if len(item) < window:
                while self.length[self.link[state]] >= len(item):
                    state = self.link[state]
                self.short.setdefault(state, (len(item), set()))[1].add(name)
        self.short_above = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.short_above[state] = state if state in self.short else self.short_above[self.link[state]]
        return self

    def _extend(self, last: int, word: int) -> int:
        """Append a word behind state ``last``; items start again from the root."""
        if (known := self.next[last].get(word)) is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, known, word)
        new = self._add({}, 0, self.length[last] + 1)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            other = self.next[at][word]
            self.link[new] = other if self.length[other] == self.length[at] + 1 else self._split(at, other, word)
        return new

    def _add(self, after: dict[int, int], link: int, length: int) -> int:
        self.next.append(after)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, at: int, state: int, word: int) -> int:
        """Part the shorter passages of ``state`` from its longer ones."""
        shorter = self._add(dict(self.next[state]), self.link[state], self.length[at] + 1)
        self.link[state] = shorter
        while at >= 0 and self.next[at].get(word) == state:
            self.next[at][word] = shorter
            at = self.link[at]
        return shorter

    def step(self, state: int, matched: int, word: int) -> tuple[int, int]:
        """State and length of the longest passage that ends with ``word``."""
        while state and word not in self.next[state]:
            state = self.link[state]
            matched = self.length[state]
        state = self.next[state].get(word, 0)
        return state, matched + 1 if state else 0

    def window_state(self, state: int) -> int:
        """The state that holds the last ``window`` words of a longer match."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def occurrences(self, text: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """Start, end and items of every window that occurs in the text, by ascending end."""
        state = matched = 0
        number, after, short_above = self.numbers.get, self.next, self.short_above
        for end, word in enumerate(map(number, text), 1):
            if word is None:
                state = matched = 0
                continue
            if word in after[state]:
                state = after[state][word]
                matched += 1
            else:
                state, matched = self.step(state, matched, word)
            if matched >= self.window:
                yield end - self.window, end, self.items[self.window_state(state)]
            if (whole := short_above[state]) >= 0:
                while whole >= 0:
                    size, names = self.short[whole]
                    if size <= matched:
                        yield end - size, end, names
                    whole = short_above[self.link[whole]]


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Benchmark passages in every document: ``doc_id``, ``n_words``, ``spans`` (first word and
    the word after the last one, merged, in order), ``items`` (ids as strings, sorted).

    One row for each row of ``docs``.  Null and empty texts have no words; null and repeated
    benchmark items are allowed, and an empty benchmark finds nothing.
    """
    automata = share_automata(benchmark, window)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = search(automata, batch.column("text").to_pylist())
            spans = [[{"first": a, "after": b} for a, b in found] for _, found, _ in rows]
            span = pa.list_(pa.struct([("first", pa.int64()), ("after", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array([n for n, _, _ in rows], pa.int64()), pa.array(spans, span),
                    pa.array([items for _, _, items in rows], pa.list_(pa.string())),
                ],
                ["doc_id", "n_words", "spans", "items"],
            )

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, spans array<struct<first: long, after: long>>, items array<string>"
    )


def without_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> Column:
    """The column ``text`` of ``docs`` without benchmark passages.

    They are cut from documents in which they cover one word in ``COVERAGE_ONE_IN`` or more; other
    texts, null ones included, stay as they are.
    """
    automata = share_automata(benchmark, window)

    def clean(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for some in texts:
            yield pd.Series(cut_passages(automata, some.tolist()), dtype=object)

    # Otherwise a filter on the column would run the search a second time.
    return F.pandas_udf(clean, "string").asNondeterministic()("text")


def search(automata: Iterable[PassageAutomaton], texts: list[bytes | None]) -> list[tuple[int, list[tuple[int, int]], list[str]]]:
    """Number of words, merged spans and sorted items of every text."""
    sizes, spans, items = [0] * len(texts), [[] for _ in texts], [set() for _ in texts]
    for automaton in automata:
        for k, text in enumerate(texts):
            found = words(text or b"")
            sizes[k] = len(found)
            if hits := list(automaton.occurrences(found)):
                spans[k] = merged([*spans[k], *((a, b) for a, b, _ in hits)])
                items[k].update(*(names for _, _, names in hits))
    return list(zip(sizes, spans, map(sorted, items)))


def contaminated(n_words: int, spans: list[tuple[int, int]]) -> bool:
    return bool(spans) and COVERAGE_ONE_IN * sum(b - a for a, b in spans) >= n_words


def cut_passages(automata: Iterable[PassageAutomaton], texts: list[str | None]) -> list[str | None]:
    """Each cut leaves a line break.  Words that a cut brings together are searched again."""
    texts, left = list(texts), [k for k, t in enumerate(texts) if t]
    while left:
        whole, again = [texts[k].encode() for k in left], []
        for k, text, (n, spans, _) in zip(left, whole, search(automata, whole)):
            if not contaminated(n, spans):
                continue
            places, kept, at = [m.span() for m in _WORD.finditer(text)], [], 0
            for a, b in spans:
                kept.append(text[at : places[a][0]])
                at = places[b - 1][1]
            texts[k] = b"\n".join([*kept, text[at:]]).decode()
            again.append(k)
        left = again
    return texts


@dataclass
class SharedAutomata:
    """Automata in files that Spark brings to every executor; iteration loads one at a time."""

    names: list[str]

    def __iter__(self) -> Iterator[PassageAutomaton]:
        return map(_load, self.names)


@lru_cache(maxsize=1)
def _load(name: str) -> PassageAutomaton:
    with open(SparkFiles.get(name), "rb") as f:
        return pickle.load(f)


def share_automata(benchmark: DataFrame, window: int = WINDOW_WORDS, most_words: int = AUTOMATON_WORDS) -> SharedAutomata:
    """Automata over all items of ``benchmark`` (``item_id``, ``text``); at least one, which may be empty."""
    spark = benchmark.sparkSession
    listed = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).filter("text is not null").distinct()
    folder, names = fresh_dir(spark, "passages"), []
    make_folder(folder)
    for part in in_parts(((r.item_id or "", words(bytes(r.text))) for r in listed.toLocalIterator()), window, most_words):
        names.append(f"passages-{uuid4().hex}")
        with open_for_writing(f"{folder}/{names[-1]}") as f:
            pickle.dump(PassageAutomaton.of(part, window), f)
        spark.sparkContext.addFile(f"{folder}/{names[-1]}")
    return SharedAutomata(names)


def in_parts(items: Iterable[tuple[str, list[bytes]]], window: int, most_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Items in lists of at most ``most_words`` words and a window.  Longer items are cut into pieces that overlap, so that
    every window is whole in one of them."""
    part, held = [], 0
    for name, item in items:
        for at in range(0, max(1, len(item) - window + 1), most_words):
            piece = item[at : at + most_words + window - 1]
            if part and held + len(piece) > most_words:
                yield part
                part, held = [], 0
            part.append((name, piece))
            held += len(piece)
    yield part
