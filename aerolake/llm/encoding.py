"""Token ids of whole texts, word by word.

A pre-tokenizer cuts a text at white space before any merge is applied, so a word with the
white space in front of it has the same ids wherever it stands.  ``TextEncoder`` keeps the
ids of the words it has met and asks the tokenizer only for new ones.  Its result equals
``Tokenizer.encode`` on the whole text.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

#: White space that every pre-tokenizer below cuts at, with the word that follows it.
_WORDS = re.compile(r"[ \n\r\t]*[^ \n\r\t]+|[ \n\r\t]+\Z")
#: One word of plain letters, white space before it and punctuation after it.  An apostrophe
#: can start a contraction, so words holding one go through the whole tokenizer.
_PLAIN = re.compile(r"([ \n]?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
_LONGEST_KEPT = 64


def default_tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """The printable stand-in that byte-level vocabularies use for each byte: printable
    Latin-1 characters stand for themselves, the others take the code points from 256 up."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class TextEncoder(dict):
    """Little-endian unsigned 32-bit ids of a text, as bytes; also the store of known words."""

    def __init__(self, path: str, keep_words: int = 600_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        #: Texts such as an end mark that have an id of their own wherever they stand.
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.vocabulary_size = self.tokenizer.get_vocab_size()
        self.keep_words = keep_words
        self._letters = _byte_letters()
        self._marks: dict[str, bytes] = {"": b""}
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        before, cut = spec.get("normalizer"), spec.get("pre_tokenizer") or {}
        steps = [s["type"] for s in (before or {}).get("normalizers", [])]
        #: "spaced": a space belongs to the word after it; "folded": white space is dropped and
        #: letters are lower-cased; otherwise texts are encoded whole.
        self.kind = "whole"
        if before is None and cut.get("type") == "ByteLevel" and cut.get("use_regex") and not cut.get("add_prefix_space"):
            self.kind = "spaced"
        elif steps == ["NFC", "Replace", "Lowercase"] and [s["type"] for s in cut.get("pretokenizers", [])] == ["Split", "ByteLevel"]:
            self.kind = "folded"

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text; nothing for an empty or null one."""
        if not text:
            return b""
        if self.kind == "whole" or any(map(text.__contains__, self.added)):
            return self._ask(text)
        if len(self) > self.keep_words:
            self.clear()
        return b"".join(map(self.__getitem__, _WORDS.findall(text)))

    def __missing__(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        ids = self._plain(*plain.groups()) if plain else self._ask(word)
        if len(word) <= _LONGEST_KEPT:
            self[word] = ids
        return ids

    def _ask(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _plain(self, space: str, letters: str, marks: str) -> bytes:
        if marks not in self._marks:
            self._marks[marks] = self._ask(marks)
        front = b""
        if self.kind == "folded":
            letters = letters.lower()
        elif space == " ":
            letters = space + letters
        elif space:
            front = self[space]
        symbols = letters.encode().decode("latin-1").translate(self._letters)
        return front + array("I", [t.id for t in self.tokenizer.model.tokenize(symbols)]).tobytes() + self._marks[marks]


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> TextEncoder:
    """One encoder for all tasks that a Python worker runs, so known words stay known."""
    return TextEncoder(path)
