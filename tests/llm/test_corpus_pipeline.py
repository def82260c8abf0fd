"""The corpus pipeline on invented documents: every row that goes is a copy, leaks or has no language."""

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string"


def letters(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(3, 8))) for _ in range(n))


def test_every_lost_row_has_a_reason(spark, tmp_path):
    item = letters(999, 12)
    kept = [(i, letters(i, 80), "aa" if i % 5 else None, f"s{i % 3}") for i in range(40)]
    kept += [(None, letters(100, 80), "aa", None), (None, letters(101, 80), "aa", "s1"), (3, letters(102, 80), "aa", "s1")]
    copies = [(50, kept[2][1], "aa", "s0"), (None, kept[3][1], "aa", "s0"), kept[4], (51, kept[40][1].upper(), "aa", "s2")]
    kept[40] = (51, kept[40][1].upper(), "aa", "s2")  # of two copies the one with an id stays
    copies[3] = (None, kept[40][1].lower(), "aa", None)
    leaks = [(None, f"{letters(103, 40)} {item} {letters(104, 40)}", "aa", "s0"), (5, f"{letters(105, 40)} {item}", "aa", "s0")]
    silent = [(60, None, "aa", "s0"), (61, "", None, "s0"), (62, "12 34", "aa", "s0")]
    spark.createDataFrame(kept + copies + leaks + silent, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert Counter((r["doc_id"], r["text"], r["source"]) for r in out) == Counter((i, text, source) for i, text, _, source in kept)
    assert {r["lang"] for r in out} == {"aa"}
    assert {r["shard"] for r in out} == {0} and all(r["mix_slot"] is not None for r in out)


def test_shards_keep_the_mix_of_sources(spark):
    docs = spark.createDataFrame([(i, letters(i, 20), "aa", f"s{i % 3}") for i in range(30)], COLUMNS)
    mixed = corpus_pipeline.mixed_sources(spark, docs, "").withColumn("mix_slot", F.col("doc_id") + 7)  # slots that no second mix would give
    assert {(r["doc_id"], r["mix_slot"]) for r in corpus_pipeline.sharded(spark, mixed, "").collect()} == {(i, i + 7) for i in range(30)}
