"""Log probabilities of documents, by context mixing and by plain word counts.

Three passes over the texts: count words, count the bits of their codes, and
score. The tables that every task needs are bounded: frequent words by their
smallest share, cells by their number. Rare words, of which there is no end,
stay in Spark tables and meet their documents in a join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from panelcast.llm.context_mixing import CELL_BITS, PREDICTORS, Mixer, WordCode, count_bits, log_odds
from panelcast.sources.stored import stage_table

# Share of all words from which one counts as frequent.
FREQUENT_SHARE = 2e-6
# Documents whose words a task holds at a time.
DOCUMENTS_AT_ONCE = 500
# Cells that travel in one row, and rows that one task adds up.
ROW_CELLS, SUMMED_ROWS = 1 << 19, 64


def _texts(batch: pd.DataFrame) -> list[bytes]:
    return [(t or "").encode("utf-8", "surrogatepass").lower() for t in batch["text"]]  # on bytes, only A-Z change


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all documents."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), DOCUMENTS_AT_ONCE):
                found: Counter = Counter()
                for text in _texts(batch[start : start + DOCUMENTS_AT_ONCE]):
                    found.update(text.split())
                yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    return docs.select("text").mapInPandas(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_letters(words: DataFrame) -> np.ndarray:
    """How often each byte is in the words of a (word, n) table; a space ends each word."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spelled, sizes = np.frombuffer(b"".join(w + b" " for w in batch["word"]), np.uint8), batch["word"].str.len() + 1
            found = np.bincount(spelled, np.repeat(batch["n"].to_numpy(), sizes), minlength=256)
            yield pd.DataFrame({"letter": np.arange(256), "n": found.astype(np.int64)})

    letters = np.zeros(256, np.int64)
    for row in words.mapInPandas(run, "letter int, n long").groupBy("letter").agg(F.sum("n").alias("n")).collect():
        letters[row["letter"]] = row["n"]
    return letters


def count_cells(docs: DataFrame, code: WordCode) -> np.ndarray:
    """Log odds by predictor and cell from the bits of all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(code)
    schema = "place int, task int, counts binary"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((PREDICTORS, 2 << CELL_BITS), np.uint32)
        for batch in batches:
            for start in range(0, len(batch), DOCUMENTS_AT_ONCE):
                count_bits(shared.value, _texts(batch[start : start + DOCUMENTS_AT_ONCE]), counts)
        pack, task = zstandard.ZstdCompressor(1), TaskContext.get().partitionId()
        for place, part in enumerate(counts.reshape(-1, ROW_CELLS)):
            if part.any():
                yield pd.DataFrame({"place": [place], "task": [task], "counts": [pack.compress(part.tobytes())]})

    def add(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(zstandard.decompress(c), np.uint32).astype(np.uint64) for c in rows["counts"])
        total = np.minimum(total, np.iinfo(np.uint32).max).astype(np.uint32)
        return pd.DataFrame({"place": [key[0]], "task": [key[1]], "counts": [zstandard.compress(total.tobytes(), 1)]})

    rows, tasks = docs.select("text").mapInPandas(run, schema), docs.rdd.getNumPartitions()
    while tasks > 0:  # sums of sums, so that no task adds up more than a fixed number of rows
        tasks //= SUMMED_ROWS
        rows = rows.withColumn("task", F.floor(F.col("task") / SUMMED_ROWS).cast("int")).groupBy("place", "task").applyInPandas(add, schema)

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            odds = [log_odds(np.frombuffer(zstandard.decompress(c), np.uint32)[None])[0].tobytes() for c in batch["counts"]]
            yield pd.DataFrame({"place": batch["place"], "odds": odds})

    out = np.zeros((PREDICTORS << CELL_BITS) * 2 // ROW_CELLS * (ROW_CELLS // 2), np.int8).reshape(-1, ROW_CELLS // 2)
    for row in rows.mapInPandas(finish, "place int, odds binary").toLocalIterator():
        out[row["place"]] = np.frombuffer(row["odds"], np.int8)
    return out.reshape(PREDICTORS, -1)


def score_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    Documents whose ``held_out`` is false teach both models. Letters A-Z count
    as lower case, words are what white space separates, and every text has an
    end, which counts as a token. ``n_known`` are the tokens that the learning
    documents have too. ``base_score`` adds up log10((c + 1) / (N + V + 1)),
    with a token's count, and the number of all and of different tokens there.
    ``score`` is the log10 probability under context mixing. Null texts have
    only their end. Repeated rows give repeated results. With nothing to learn
    from, all tokens are unknown and ``score`` rests on the codes alone.
    """
    learning = docs.where("not held_out")
    words = stage_table(count_words(learning), "words")
    ends = learning.count()
    totals = words.agg(F.sum("n"), F.count("*")).first()
    n_all, n_different = (totals[0] or 0) + ends, totals[1] + (ends > 0)
    is_frequent = F.col("n") >= max(2.0, FREQUENT_SHARE * n_all)
    frequent = {bytes(r["word"]): r["n"] for r in words.where(is_frequent).sort("word").toLocalIterator()}
    code = WordCode(frequent, ends, n_all - ends - sum(frequent.values()), count_letters(words.where(~is_frequent)))
    mixer = Mixer(code, count_cells(learning, code))
    shared = docs.sparkSession.sparkContext.broadcast((mixer, {w: math.log10(n + 1) for w, n in frequent.items()}))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mixer, logs = shared.value
        row = TaskContext.get().partitionId() << 33
        for batch in (b[i : i + DOCUMENTS_AT_ONCE] for b in batches for i in range(0, len(b), DOCUMENTS_AT_ONCE)):
            texts, out = _texts(batch), []
            for text in texts:
                found = text.split()
                known = [logs[w] for w in found if w in logs]
                rare = Counter(w for w in found if w not in logs) if len(known) < len(found) else {}
                hashes = np.fromiter((xxh64_intdigest(w, 42) for w in rare), np.uint64, len(rare)).view(np.int64)
                out.append((row, len(found) + 1, len(known), math.fsum(known), hashes, list(rare.values())))
                row += 1
            out = pd.DataFrame(out, columns=["row", "n_tokens", "frequent", "logs", "rare", "times"])
            yield pd.concat([batch[["doc_id", "held_out"]].reset_index(drop=True), out, pd.Series(mixer.score(texts) / math.log(10), name="score")], axis=1)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, held_out boolean, row long, n_tokens long, frequent long, logs double, rare array<long>, times array<int>, score double"
    scored = stage_table(docs.select("doc_id", "text", "held_out").mapInPandas(run, schema), "scored")
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w")).select("row", F.col("w.rare").alias("hash"), F.col("w.times").alias("times"))
    counts = words.where(~is_frequent).select(F.xxhash64("word").alias("hash"), "n")
    found = rare.join(counts, "hash").groupBy("row").agg(F.sum("times").alias("rare_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_logs"))
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + math.log10(ends + 1)
    return scored.join(found, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("frequent") + F.coalesce("rare_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * math.log10(n_all + n_different + 1)).alias("base_score"),
        "score",
    )
