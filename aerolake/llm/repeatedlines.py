"""Lines that many documents repeat, such as menus, licences and footers.

Every line has a key: itself without the white space around it and with A to Z in lower case.  A key
found in enough documents stays only in the one with the largest id.  Keys travel as hashes; a text
itself moves once, to meet the positions of its dropped lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.words import WHITE_SPACE, lower_ascii
from aerolake.operators.joins import broadcast_if_bounded

#: Shorter keys are never dropped.
FEWEST_CHARACTERS = 20
#: Documents that a key must be in before it is dropped.
FEWEST_DOCUMENTS = 3
#: Repeated keys are broadcast up to this number (about 10 MB) and joined by a shuffle beyond it.
MOST_BROADCAST_KEYS = 200_000


def lines_of(text: Column) -> Column:
    """All lines of a text; a null or empty one has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def drop_repeated_lines(
    docs: DataFrame, fewest_characters: int = FEWEST_CHARACTERS, fewest_documents: int = FEWEST_DOCUMENTS
) -> DataFrame:
    """``doc_id``, ``text`` without repeated lines, ``n_lines`` (before) and ``n_dropped`` for each row of ``docs``.

    Rows with the same ``doc_id`` count as one document and are treated alike.  A null id counts as no
    document and keeps no repeated line.  A text that loses all its lines becomes empty.
    """
    # The hash of the text tells rows without an id apart.
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    line = docs.select("doc_id", "text_hash", F.posexplode(lines_of(F.col("text"))).alias("at", "line"))
    line = line.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).filter(F.char_length("line") >= fewest_characters)
    line = line.select("doc_id", "text_hash", "at", F.unhex(F.md5(lower_ascii(F.col("line")).cast("binary"))).alias("key"))

    # One row for each key and document first, so a line that is everywhere is counted by many tasks.
    held = line.groupBy("key").agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("last"))
    repeated = broadcast_if_bounded(held.filter(F.col("n") >= fewest_documents).select("key", "last"), MOST_BROADCAST_KEYS)

    dropped = line.join(repeated, "key").filter(~F.col("doc_id").eqNullSafe(F.col("last")))
    dropped = dropped.groupBy(F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_hash")).agg(F.collect_set("at").alias("dropped"))
    same = docs["doc_id"].eqNullSafe(dropped["of_id"]) & (docs["text_hash"] == dropped["of_hash"])
    found = docs.join(dropped, same, "left").select("doc_id", lines_of(F.col("text")).alias("lines"), "dropped")
    return found.select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.array_join("lines", "\n")).otherwise(_without(F.col("lines"), F.col("dropped"))).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def _without(lines: Column, dropped: Column) -> Column:
    """The other lines, in order.  ``array_except`` looks positions up in a hash set, so long texts take linear time."""
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
    return F.array_join(F.transform(kept, lambda at: F.get(lines, at)), "\n")
