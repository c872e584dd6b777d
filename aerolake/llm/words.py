"""Words, letters and samples that the text operators share."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space.
WHITE_SPACE = " \t\n\x0b\x0c\r"

#: Every ASCII character but a letter becomes a space.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def letter_words(text: str | None) -> list[bytes]:
    """Lower-cased UTF-8 words of a text; ASCII digits, marks and white space part them."""
    return text.lower().encode().translate(_LETTERS).split() if text else []


def lower_ascii(text: Column) -> Column:
    """The text with A to Z in lower case and every other letter as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def hash_share(key: str, wanted: int, available: int) -> Column:
    """True for about ``wanted`` of ``available`` rows, always the same ones for the same keys."""
    share = min(1.0, wanted / max(1, available))
    return F.pmod(F.xxhash64(F.lit(11), key), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Documents with their labels, about ``most`` at most, chosen by a hash of ``doc_id``.
    The sampled labels have a bounded size, so they are broadcast to the documents."""
    some = labels.filter(hash_share("doc_id", most, labels.count()))
    return docs.select("doc_id", "text", "lang").join(F.broadcast(some), "doc_id")
