"""The operators over whole tables of a data folder: one function per result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import kd_shards as shards
from panelcast.llm import attention_quality, filter_audit, hard_negatives, language_id, leaks, packing, perplexity, simhash, source_mix, warc
from panelcast.llm import text_scores as scoring
from panelcast.llm.numbering import running_start
from panelcast.sources.stored import stage_table
from panelcast.sources.tables import read_table

SHARDS = 8


def _held_out(folds: int, fold: int) -> Column:
    """True for documents that nothing is learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint over three-word shingles and its component of near copies."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), width=3, max_bits=3)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its distance in word edits."""
    return leaks.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability by context mixing and by word counts, learned from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", _held_out(7, 2).alias("held_out"))
    return scoring.score_texts(docs)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's block and slot in a mix that weighs sources by the square root of their bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return source_mix.mix_sources(docs).select("doc_id", "source", "mix_block", "mix_slot")


def web_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its record in a web archive, written and read back."""
    pages = read_table(spark, data_dir, "pages")
    number = lambda name: F.regexp_extract(name, r"^<urn:page:(.*)>$", 1).try_cast(pages.schema["page_id"].dataType)
    records = warc.archived_pages(pages)
    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"), "error")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labels of four fifths of the documents."""
    held_out = _held_out(5, 0)
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    scored = attention_quality.score_quality(docs, attention_quality.fit_quality(docs, labels))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", _held_out(4, 2))
    model = language_id.fit_languages(docs.where("not held_out"))
    return language_id.identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def perplexity_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts and perplexity, and whether the rules keep it."""
    judged = perplexity.judge_quality(read_table(spark, data_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *(c for c in judged.columns if c not in first))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard out of eight of near-equal bytes, and its place in it."""
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    docs = read_table(spark, data_dir, "documents").withColumns({"size": source_mix.text_bytes(), "text_crc32": crc})
    target = max(1, -(-(docs.agg(F.sum("size")).first()[0] or 0) // SHARDS))
    placed = shards.kd_shards(docs, target).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard")
    placed = running_start(stage_table(placed, "placed"), ["shard"], ["doc_id"], name="slot")
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def hard_negative_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector, with every seventh label moved on by one to stand for label errors."""
    rows = read_table(spark, data_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(rows.select("vec_id", label.alias("label"), F.col("embedding").alias("vector")), F.col("vec_id") % 50 == 0)


def filter_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source in every order they may run in."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return filter_audit.audit_filters(spark, f"{data_dir}/documents.parquet*", labels)  # a pattern also finds a table that is one file


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's pieces in training sequences of 1024 tokens."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        spec = file.read()
    pieces = packing.pack_examples(packing.tokenize_examples(read_table(spark, data_dir, "documents"), "doc_id", spec), "doc_id")
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset")
