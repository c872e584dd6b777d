"""How text filters interact: what each one removes in every order in which they can be applied.

Which filters a document fails does not depend on the order, so documents are first counted by the
set of filters they fail.  The orders are the paths through the lattice of all subsets of filters,
from none applied to all applied; an edge adds one filter.  What a filter removes depends on its edge
alone.  Counting the paths that reach an edge and those that leave it says how many orders use it.  So
the audit looks at each edge once, however many orders there are, and reads the steps of every order
and the Shapley value of every filter from the same edges.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.words import WHITE_SPACE

FEWEST_WORDS = 50
#: Percentages: distinct words, capital letters.
LEAST_DISTINCT, MOST_CAPITALS = 65, 5
_GAP = f"[{WHITE_SPACE}]+"

#: The filters, in the order of their bits.
FILTERS = "ABCDE"


def failed_rules(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text_hash`` and ``fails``, the bits of the filters that depend on the text alone:
    A too few words, B too few different words, C too many capital letters, D a sign of markup or code.
    A null text counts as empty."""
    text = docs.withColumn("text", F.coalesce("text", F.lit("")))
    trimmed = F.btrim("text", F.lit(WHITE_SPACE))
    words = text.withColumn("words", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _GAP, -1)))
    counted = words.withColumns({
        "n": F.size("words"),
        "distinct": F.size(F.array_distinct("words")),
        "capitals": F.octet_length(F.regexp_replace("text", "[^A-Z]+", "")),
    })
    rules = [
        F.col("n") < FEWEST_WORDS,
        100 * F.col("distinct") < LEAST_DISTINCT * F.col("n"),
        100 * F.col("capitals").cast("long") > MOST_CAPITALS * F.char_length("text"),
        F.col("text").rlike("[#$%&*|]"),
    ]
    fails = sum((F.when(rule, 1 << bit).otherwise(0) for bit, rule in enumerate(rules)), F.lit(0))
    return counted.withColumns({"fails": fails, "text_hash": F.unhex(F.sha2("text", 256))}).drop("words", "n", "distinct", "capitals")


def failing_sets(docs: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """Documents counted by ``part`` (their source, empty if null), ``good``, ``toxic`` and ``fails``.

    Filter E fails every document whose text a smaller id has; of rows with the same id and text all
    but one fail, and a null id is larger than any other.  A document with several labels is good or toxic
    if one of them says so.  Intermediate rows, without texts, go below ``folder`` on shared storage.
    """
    spark, copy, kind = docs.sparkSession, 1 << FILTERS.index("E"), ["part", "good", "toxic", "fails"]
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marks.write.parquet(f"{folder}/labels")
    found = failed_rules(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text")).drop("text")
    found.join(spark.read.parquet(f"{folder}/labels"), "doc_id", "left").fillna(False, ["good", "toxic"]).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    first = rows.groupBy("text_hash").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", *kind)).alias("first"))
    first = first.select("first.*").groupBy(kind).count()
    copies = rows.groupBy(kind).count().unionByName(first.withColumn("count", -F.col("count")))
    sets = first.unionByName(copies.withColumn("fails", F.col("fails") + copy))
    return sets.groupBy(kind).agg(F.sum("count").alias("n"))


def lattice_edges(filters: int) -> list[tuple[int, int, int]]:
    """Every edge of the subset lattice as ``(applied, filter, orders)``: the set of filters applied before,
    the filter added, and the number of orders that do so."""
    states = range(1 << filters)
    reach, leave = [1] * len(states), [1] * len(states)
    for s in states[1:]:
        reach[s] = sum(reach[s ^ 1 << f] for f in range(filters) if s >> f & 1)
    for s in states[-2::-1]:
        leave[s] = sum(leave[s | 1 << f] for f in range(filters) if not s >> f & 1)
    return [(s, f, reach[s] * leave[s | 1 << f]) for s in states for f in range(filters) if not s >> f & 1]


def audit_edges(sets: DataFrame, filters: int = len(FILTERS)) -> DataFrame:
    """What happens to the documents of each ``part`` on each edge, and ``shapley``, what the edge's filter
    removes over all orders."""
    edges = F.array(*[F.struct(*(F.lit(v).alias(k) for k, v in zip(("applied", "filter", "orders"), e))) for e in lattice_edges(filters)])
    each = sets.select("*", F.inline(edges)).withColumn("own", F.expr("shiftleft(1, filter)"))
    fails, before = (F.col("fails").bitwiseAND(F.col("own")) != 0), (F.col("fails").bitwiseAND(F.col("applied")) != 0)

    def documents(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    counts = each.groupBy("part", "applied", "filter", "orders").agg(
        documents(~fails & ~before).alias("kept"),
        documents(fails & ~before).alias("removed"),
        documents(fails & before).alias("redundant"),
        documents(F.col("fails") == F.col("own")).alias("unique_fails"),
        documents(fails & ~before & F.col("good")).alias("good_lost"),
        documents(fails & ~before & F.col("toxic")).alias("toxic_lost"),
    )
    return counts.withColumn("shapley", F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "filter")))


def audit_orders(edges: DataFrame, filters: str = FILTERS) -> DataFrame:
    """The edges as steps: a row for each part, ``filter_order`` and ``step``.  There are as many steps as
    orders times filters, whatever the corpus, so they are broadcast."""
    steps = [
        ("".join(filters[f] for f in order), k + 1, sum(1 << f for f in order[:k]), order[k])
        for order in permutations(range(len(filters))) for k in range(len(filters))
    ]
    listed = edges.sparkSession.createDataFrame(steps, "filter_order string, step int, applied int, filter int")
    counts = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return edges.join(F.broadcast(listed), ["applied", "filter"]).select("part", "filter_order", "step", *counts)
