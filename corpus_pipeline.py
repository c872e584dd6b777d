"""Clean a corpus and pack it into training sequences.

``run(spark, folder)`` reads ``documents`` from a folder of Parquet tables, applies the stages in
order and stores what each one keeps on shared storage, so a lost executor costs one stage at
most.  ``labels`` and ``benchmark`` come from the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm import quality, toxicity
from aerolake.llm.contamination import without_passages
from aerolake.llm.jobs import pack_documents
from aerolake.llm.simhash import near_duplicates
from aerolake.sinks.paths import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely clean than toxic.  Null and empty texts stay."""
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.filter(F.element_at(toxicity.toxicity(model, docs), -1) < 0.5)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose nearest labelled neighbours are mostly good.  Texts without words resemble none of them and
    go by the share of good labels, all together."""
    model = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.filter(quality.quality_score(model, docs) >= 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of every near-duplicate group: that with the smallest id, or the first of them if the
    id is repeated.  A row without an id stays only if its group has no other.  Rows are numbered and
    stored first, because ids need not tell them apart."""
    work = fresh_dir(spark, "near-duplicates")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(f"{work}/rows")
    rows = spark.read.parquet(f"{work}/rows")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"), f"{work}/groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row"))
    grouped = groups.select(F.col("doc_id").alias("row"), F.col("component_id").alias("group")).join(rows.select("row", "doc.doc_id"), "row")
    kept = grouped.groupBy("group").agg(first.alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the benchmark passages that contaminate them.  One that consists of
    nothing else goes; ``n_chars`` follows the text."""
    clean = without_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    cut = docs.select(F.struct("*").alias("doc"), clean.alias("clean"))
    cut = cut.filter("clean IS NULL OR clean = doc.text OR trim(BOTH FROM replace(clean, '\n', ' ')) <> ''")
    length = F.when(F.col("clean") == F.col("doc.text"), F.col("doc.n_chars")).otherwise(F.char_length("clean").cast("long"))
    changed = {"text": F.col("clean")} | ({"n_chars": length} if "n_chars" in docs.columns else {})
    return cut.select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", cut_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed corpus; every stage reads what the one before it has stored."""
    work, docs = fresh_dir(spark, "corpus"), spark.read.parquet(f"{folder}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{work}/{k}")
        docs = spark.read.parquet(f"{work}/{k}")
    return STAGES[-1][1](spark, docs, folder)
