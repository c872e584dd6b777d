"""Corpus jobs over a folder of Parquet tables (``documents``, ``labels``, ``benchmark``,
``pages`` and ``embeddings``).  Each takes ``(spark, folder)`` and covers its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm import filteraudit, language, maintext, merkle, quality, toxicity
from aerolake.llm.contamination import COVERAGE_ONE_IN, find_passages
from aerolake.llm.encoding import default_tokenizer
from aerolake.llm.nearest import nearest_vectors
from aerolake.llm.packing import place_pieces, store_pieces
from aerolake.llm.repeatedlines import drop_repeated_lines
from aerolake.llm.sharding import deal_into_shards
from aerolake.llm.simhash import near_duplicates
from aerolake.llm.tokenfiles import read_token_files, write_token_files
from aerolake.llm.words import lower_ascii
from aerolake.sinks.paths import fresh_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(parts: int) -> Column:
    """A fixed fold of every document, by the checksum of its id; a null id is in none."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels of two folds in three."""
    docs, held_out = _table(spark, folder, "documents"), F.coalesce(_fold(3) == 1, F.lit(False))
    model = quality.train(docs, _table(spark, folder, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(model, docs).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four folds in five."""
    docs, held_out = _table(spark, folder, "documents"), F.coalesce(_fold(5) == 0, F.lit(False))
    model = language.train(docs.filter(~held_out), default_tokenizer("piece_bpe_32k.model"), fresh_dir(spark, "languages"))
    return language.predict_language(docs, model, "doc_id", held_out.alias("held_out"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, overall and in each category of the chain."""
    docs = _table(spark, folder, "documents")
    model = toxicity.train(docs, _table(spark, folder, "labels"))
    names = F.array(*map(F.lit, model.categories))
    return (
        docs.select("doc_id", toxicity.toxicity(model, docs).alias("found"))
        .select("doc_id", F.element_at("found", -1).alias("score"), F.map_from_arrays(names, "found").alias("categories"))
        .select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "categories")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(_table(spark, folder, "documents"), fresh_dir(spark, "near-duplicates"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Encode and pack documents; describe every placed piece and its ids."""
    work = fresh_dir(docs.sparkSession, "packing")
    pieces = store_pieces(docs, f"{work}/pieces", default_tokenizer("word_bpe_49k.json"))
    described = pieces.select("row", "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return described.join(place_pieces(pieces, f"{work}/places"), ["row", "piece"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document: sizes near equal, equal texts together."""
    dealt = deal_into_shards(_table(spark, folder, "documents"), fresh_dir(spark, "shards"))
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = _table(spark, folder, "pages")
    return maintext.main_text(pages, maintext.train(pages)).withColumn("n_chars", F.char_length("text").cast("long"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as binary token files and describe every document as read from them."""
    files = fresh_dir(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), files, default_tokenizer("byte_bpe_50k.json"), end_id=0)
    return read_token_files(spark, files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark, and of which items."""
    found = find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["after"] - s["first"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), "items").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") * COVERAGE_ONE_IN >= F.col("n_words"))).alias("contaminated"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes from every source, in every order of the filters."""
    sets = filteraudit.failing_sets(_table(spark, folder, "documents"), _table(spark, folder, "labels"), fresh_dir(spark, "filter-audit"))
    return filteraudit.audit_orders(filteraudit.audit_edges(sets))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proof of every document, checked against texts of which a fifth has lost its capitals."""
    docs, work = _table(spark, folder, "documents"), fresh_dir(spark, "manifest")
    changed = F.coalesce(_fold(5) == 0, F.lit(False))
    found = F.when(changed, lower_ascii(F.col("text"))).otherwise(F.col("text"))
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    digest = merkle.row_digest(*columns, F.col("text"))
    leaves = docs.select(F.col("source").alias("group"), "doc_id", digest.alias("digest"), merkle.row_digest(*columns, found).alias("found"))
    manifest = merkle.build_manifest(leaves, work)
    if manifest is None:
        return spark.createDataFrame([], "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
    return merkle.check_rows(manifest, work).select(
        "doc_id",
        *[merkle.as_hex(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")],
        F.sha2(merkle.as_hex(F.col("proof")), 256).alias("proof_sha256"),
        merkle.as_hex(F.col("folded")).alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of every document many others repeat, and the checksum of what stays."""
    return drop_repeated_lines(_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
