"""Prepares a training corpus from a table of documents, stage by stage.

Each stage gets what the one before it kept, stored as a table, and returns a
table again. Up to the mix of sources, these have the columns of the documents;
the last two stages add to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.kd_shards import kd_shards
from panelcast.llm.language_id import UNDETERMINED, fit_languages, identify_languages
from panelcast.llm.leaks import find_leaks
from panelcast.llm.simhash import near_duplicates
from panelcast.llm.source_mix import mix_sources
from panelcast.sources.stored import stage_table
from panelcast.sources.tables import read_table

SHARD_BYTES = 64 << 20


def _row_key() -> Column:
    """A row's own key: ids may be null or shared by different texts, and rows equal in both are copies."""
    return F.xxhash64("doc_id", "text")


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; where ``lang`` is null, it becomes that language.

    Null texts and those without a letter go.
    """
    found = identify_languages(docs, fit_languages(docs)).where(F.col("lang_pred") != UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies, once.

    A null id counts as the largest. Different texts that share an id, or have none, all stay.
    """
    keyed = docs.withColumn("_key", _row_key())
    groups = near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"), width=3, max_bits=3)
    members = keyed.select("_key", "doc_id").distinct().join(groups.select(F.col("doc_id").alias("_key"), "component_id").distinct(), "_key")
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_key")
    first = members.groupBy("component_id").agg(F.min(rank)["_key"].alias("_key"))
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark, whatever their ids."""
    keyed = docs.withColumn("_key", _row_key())
    leaked = find_leaks(keyed.select(F.col("_key").alias("doc_id"), "text"), read_table(spark, data_dir, "benchmark"))
    return keyed.join(leaked.select(F.col("doc_id").alias("_key")).distinct(), "_key", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with ``mix_block`` and ``mix_slot``, their place in a mix of the sources by target weights."""
    return mix_sources(docs)


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their ``shard``, beside their place in the mix of sources.

    A shard holds few sources, and stored rows have no order. Readers that take
    documents from all shards by ``mix_slot`` get the target weights.
    """
    own = [c for c in docs.columns if c not in ("mix_block", "mix_slot")]
    return kd_shards(docs, SHARD_BYTES).select(*own, "shard", "mix_block", "mix_slot")


STAGES = [
    ("language", known_languages),
    ("near copies", one_of_near_copies),
    ("benchmark items", without_benchmark_items),
    ("source mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the documents of a data folder through all stages."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
