"""Check-ins reunited with the tickets that they miss because their passenger id was mistyped.

A check-in id and a ticket id are taken for the same passenger if one typo separates them, both are on the same
flight, and neither has another such partner.  Ids within one typo share a text that lacks one character of each, or
are one longer than such a text; so candidates meet by flight and shortened id, and never as all pairs of a flight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.operators.joins import stored_keys


def one_typo_apart(a: str, b: str) -> Column:
    """Whether one character replaced, added or left out, or two neighbours swapped, turns column ``a`` into ``b``."""
    swapped = F.exists(
        F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))),
        lambda k: F.concat(F.substring(F.col(a), F.lit(1), k - 1), F.substring(F.col(a), k + 1, F.lit(1)), F.substring(F.col(a), k, F.lit(1)), F.substring(F.col(a), k + 2, F.length(a))) == F.col(b),
    )
    return (F.col(a) != F.col(b)) & ((F.levenshtein(a, b) == 1) | ((F.length(a) == F.length(b)) & swapped))


def _shortened(ids: DataFrame, name: str) -> DataFrame:
    """Each id with its flight, under itself and every text that lacks one of its characters."""
    text = F.col(name)
    shorter = F.transform(F.sequence(F.lit(1), F.length(text)), lambda k: F.concat(F.substring(text, F.lit(1), k - 1), F.substring(text, k + 1, F.length(text))))
    return ids.select(name, "flight_id", F.explode(F.array_distinct(F.array_append(shorter, text))).alias("short"))


def repair_passenger_ids(checkins: DataFrame, tickets: DataFrame) -> DataFrame:
    """``file_name, line_no, passenger_id`` of every check-in whose id names a ticket holder only when repaired, and
    that holder's ``ticket_passenger_id``.

    Edge spaces are a mistake of their own: an id that equals a holder's without them is repaired, and needs no partner.
    Null and empty ids, and ticket id 0 for seats without a single holder, take no part.
    """
    trimmed = F.trim("passenger_id")
    seen = checkins.filter(trimmed != "").withColumn("typed", trimmed)
    held = tickets.filter("passenger_id <> 0").select(F.col("passenger_id").cast("string").alias("holder"), "flight_id")

    # Distinct ids are stored, so that a join can split the rows of an id that very many share.
    holders, typed = stored_keys(held, ["holder"]), stored_keys(seen, ["typed"])
    unknown = seen.join(holders, F.col("typed") == F.col("holder"), "left_anti")
    unmet = held.join(typed, F.col("typed") == F.col("holder"), "left_anti")
    left = _shortened(unknown.filter("flight_id IS NOT NULL").select("typed", "flight_id").distinct(), "typed")
    right = _shortened(unmet.filter("flight_id IS NOT NULL").distinct(), "holder")
    pairs = left.join(right, ["flight_id", "short"]).select("typed", "holder").distinct().filter(one_typo_apart("typed", "holder"))
    partners = [F.count("*").over(Window.partitionBy(c)) for c in ("typed", "holder")]
    pairs = pairs.select("*", partners[0].alias("a"), partners[1].alias("b")).filter("a = 1 AND b = 1").select("typed", "holder")

    spaced = seen.filter("passenger_id <> typed").join(holders, F.col("typed") == F.col("holder"))
    found = spaced.select("file_name", "line_no", "passenger_id", "holder").unionByName(
        unknown.join(pairs.checkpoint(), "typed").select("file_name", "line_no", "passenger_id", "holder")
    )
    return found.select("file_name", "line_no", "passenger_id", F.col("holder").cast("long").alias("ticket_passenger_id"))
