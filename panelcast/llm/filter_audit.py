"""What each filter of a document table removes, in every order the filters may run in.

Documents arrive as files of a stream. Whether a text repeats an earlier
document is not known when it arrives, since a copy with a smaller id may still
come. So a keyed state holds the smallest id seen of every text, some dozens of
texts a key. When a smaller one arrives, the counters take back what they had
for the former holder and count it as a copy. The counters say how many documents of a part fail which
set of filters; the audit of all orders follows from them alone.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from itertools import combinations, permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import fresh_dir
from panelcast.sources.stored import write_once

SPACES = r"[\x20\x09-\x0D]+"
COPY = "E"
LAST_ID = (1 << 63) - 1
TEXTS_PER_KEY = 32
ARRIVALS = "key bigint, text string, id bigint, cell string, n bigint"


def text_failures(text: Column) -> dict[str, Column]:
    """Filters by letter, each true where a text fails: A short, B repetitive, C shouting, D markup."""
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def _holders(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts before the shuffle: a row for the smallest id of each text; others are copies for sure and keep no text."""
    for rows in frames:
        copy = rows["id"] > rows.groupby("text")["id"].transform("min")
        rows = rows.assign(key=rows["key"].mask(copy, -1 - rows["key"]), text=rows["text"].mask(copy, ""), id=rows["id"].mask(copy, 0), n=1)
        yield rows.groupby(["key", "text", "id", "cell"], as_index=False, sort=False)["n"].sum()


def _moves(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Changes of the counters by the arrivals of one key; a key below 0 has settled copies only."""
    moves: Counter = Counter()
    holders = json.loads(state.get[0]) if state.exists else {}
    for rows in frames:
        for text, doc_id, cell, n in zip(*(rows[c].tolist() for c in ("text", "id", "cell", "n"))):
            if key[0] < 0:
                moves[cell, True] += n
                continue
            smallest, held = holders.get(text, (None, {}))
            if smallest is None or doc_id < smallest:
                for former, m in held.items():
                    moves[former, False] -= m
                    moves[former, True] += m
                smallest, held = doc_id, {}
            if doc_id == smallest:
                held[cell] = held.get(cell, 0) + n
                holders[text] = smallest, held
            moves[cell, doc_id > smallest] += n
    if holders:
        state.update((json.dumps(holders),))
    changed = [(cell, copy, n) for (cell, copy), n in moves.items() if n]
    yield pd.DataFrame(changed, columns=["cell", "copy", "n"])


def count_failures(docs: DataFrame, failures: dict[str, Column], part: Column, labels: DataFrame, keys: int, out_dir: str) -> DataFrame:
    """Run the stream ``docs`` (doc_id, text) to its end: documents per part, failed filters and labels.

    ``labels`` has a row per ``doc_id`` with ``good`` and ``toxic``. A null text
    equals an empty one, a null part the empty name. A null id comes after all
    others. Rows that share their id and text are no copies of each other.
    Progress is kept in ``out_dir``: a later call with the same folder and number
    of ``keys`` goes on with the files that have arrived since.
    """
    text = F.coalesce("text", F.lit(""))
    bits = sum((F.when(fails, F.lit(1 << i)).otherwise(0) for i, fails in enumerate(failures.values())), F.lit(0))
    rows = docs.select("doc_id", F.sha2(text.cast("binary"), 256).alias("text"), bits.alias("bits"), F.coalesce(part, F.lit("")).alias("part"))
    marks = labels.groupBy("doc_id").agg(F.max("good").alias("good"), F.max("toxic").alias("toxic"))
    flag = lambda name: F.coalesce(F.col(name), F.lit(False)).alias(name)
    cell = F.to_json(F.struct("part", "bits", flag("good"), flag("toxic")))
    key = F.pmod(F.xxhash64("text"), F.lit(keys)).alias("key")
    rows = rows.join(marks, "doc_id", "left").select(key, "text", F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"), cell.alias("cell"), F.lit(1).cast("long").alias("n"))
    moves = rows.mapInPandas(_holders, ARRIVALS).groupBy("key")
    moves = moves.applyInPandasWithState(_moves, "cell string, copy boolean, n bigint", "holders string", "update", "NoTimeout")

    def store(batch: DataFrame, number: int) -> None:
        batch.groupBy("cell", "copy").agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{out_dir}/moves/batch={number}")

    query = moves.writeStream.outputMode("update").option("checkpointLocation", f"{out_dir}/progress")
    query.foreachBatch(store).trigger(availableNow=True).start().awaitTermination()
    schema = "part string, bits int, good boolean, toxic boolean"
    counted = docs.sparkSession.read.schema("cell string, copy boolean, n bigint").parquet(f"{out_dir}/moves")
    counted = counted.select(F.from_json("cell", schema).alias("c"), "copy", "n").select("c.*", "copy", "n")
    bits = F.col("bits") + F.when(F.col("copy"), F.lit(1 << len(failures))).otherwise(0)
    return counted.groupBy("part", bits.alias("bits"), "good", "toxic").agg(F.sum("n").alias("n")).where("n != 0")


def audit_orders(counted: DataFrame, letters: str) -> DataFrame:
    """Per part, order of the filters and step: what its filter removes there, and what that costs.

    Bit i of ``bits`` stands for the i-th letter. What a filter removes depends
    on the set of filters before it only, so the sums are made once a set.
    """
    bit = {letter: 1 << i for i, letter in enumerate(letters)}
    sets = [(f, sum(bit[x] for x in before)) for f in letters for k in range(len(letters)) for before in combinations(letters.replace(f, ""), k)]
    places = F.explode(F.array(*(F.struct(F.lit(f).alias("letter"), F.lit(bit[f]).alias("own"), F.lit(before).alias("before")) for f, before in sets)))
    rows = counted.select("*", places.alias("place")).select("*", "place.*")
    fails, gone = F.col("bits").bitwiseAND(F.col("own")) != 0, F.col("bits").bitwiseAND(F.col("before")) != 0
    total = lambda condition, name: F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name)
    sums = rows.groupBy("part", "letter", "before").agg(
        total(~fails & ~gone, "kept"), total(fails & ~gone, "removed"), total(fails & gone, "redundant"),
        total(F.col("bits") == F.col("own"), "unique_fails"),
        total(fails & ~gone & F.col("good"), "good_lost"), total(fails & ~gone & F.col("toxic"), "toxic_lost"),
    )
    steps = [("".join(o), i + 1, f, sum(bit[x] for x in o[:i])) for o in permutations(letters) for i, f in enumerate(o)]
    orders = counted.sparkSession.createDataFrame(steps, "filter_order string, step int, letter string, before int")
    joined = sums.join(F.broadcast(orders), ["letter", "before"])
    share = joined.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    counts = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return joined.join(share, ["part", "letter"]).select("part", "filter_order", "step", *counts)


def audit_filters(spark: SparkSession, path: str, labels: DataFrame, files_per_batch: int = 1000, out_dir: str | None = None) -> DataFrame:
    """Audit the text filters and exact copies over the Parquet files of documents in ``path``, by source.

    The state lives in the session's state store; for a corpus with more texts
    than executors hold in memory, choose the one on disk (RocksDB).
    """
    out_dir = out_dir or fresh_dir(spark, "filter-audit")
    known = spark.read.parquet(path)
    keys = write_once(known.agg((F.count("*") / TEXTS_PER_KEY + 1).cast("long").alias("keys")), f"{out_dir}/keys").first()["keys"]
    docs = spark.readStream.schema(known.schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)
    failures = text_failures(F.coalesce("text", F.lit("")))
    counted = count_failures(docs, failures, F.col("source"), labels, keys, out_dir)
    return audit_orders(counted, "".join(failures) + COPY)
