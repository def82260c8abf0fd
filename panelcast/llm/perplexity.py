"""Quality rules: length, repetition, and perplexity under a character model per language.

The model is an interpolated modified Kneser-Ney model over four characters.
Spark counts all n-grams; the shares they leave to shorter ones follow from
those counts. A text whose perplexity per word lies outside its language's
band is rejected: far too predictable texts repeat themselves, far too
surprising ones are full of symbols or in another language.

An n-gram is packed into one 64-bit number, 16 bits a character, so that the
tables are sorted arrays that a binary search goes through. N-grams below a
minimum share of all leave their probability to the shorter ones, which bounds
the tables to ``1 / min_share`` entries per language and length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.sources.stored import stage_table

ORDER = 4
MIN_SHARE = 1e-6
# Half the band's width, in standard deviations as the middle half of the documents suggests them.
BAND = 6.0
SPACES, SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"


def grams(text: str) -> np.ndarray:
    """Every character of the text with the three before it; the latest is in the lowest 16 bits."""
    units = np.frombuffer(("\n" * (ORDER - 1) + text).encode("utf-16-le", "surrogatepass"), np.uint16).astype(np.uint64)
    n = len(units) - ORDER + 1
    out = np.zeros(n, np.uint64)
    for i in range(ORDER):
        out = out << np.uint64(16) | units[i : i + n]
    return out


def gram_table(docs: DataFrame) -> DataFrame:
    """(lang, gram, n) over all documents that have a language."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                found, n = np.unique(np.concatenate([grams(t) for t in texts]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": found.view(np.int64), "n": n})

    rows = docs.where("lang is not null and text <> ''").select("lang", "text").mapInPandas(run, "lang string, gram long, n long")
    return rows.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def discounted(table: DataFrame, order: int, min_share: float) -> DataFrame:
    """(lang, size, gram, p): what each n-gram of one length keeps of its context's probability.

    ``n`` counts occurrences at the full length and different characters
    before the n-gram at shorter ones. The discounts for counts of one, two
    and more come from how many n-grams have counts of one to four.
    """
    seen = [F.count_if(F.col("n") == i).cast("double") for i in range(1, 5)]
    rates = table.groupBy("lang").agg(*(c.alias(f"n{i}") for i, c in enumerate(seen, 1)), F.sum("n").alias("all"))
    # A language with few n-grams may have none of some count; each is taken as at least one.
    n1, n2, n3, n4 = (F.greatest(f"n{i}", F.lit(1.0)) for i in range(1, 5))
    y = n1 / (n1 + 2 * n2)
    off = [F.least(F.greatest(i - (i + 1) * y * b / a, F.lit(0.1)), F.lit(i - 0.1)) for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    rates = rates.select("lang", "all", *(c.alias(f"off{i}") for i, c in enumerate(off, 1)))
    context = F.shiftrightunsigned("gram", 16)
    totals = table.groupBy("lang", context.alias("context")).agg(F.sum("n").alias("total"))
    less = F.when(F.col("n") == 1, F.col("off1")).when(F.col("n") == 2, F.col("off2")).otherwise(F.col("off3"))
    kept = table.withColumn("context", context).join(F.broadcast(rates), "lang").where(F.col("n") >= min_share * F.col("all"))
    kept = kept.join(totals, ["lang", "context"])
    return kept.select("lang", F.lit(order).alias("size"), "gram", ((F.col("n") - less) / F.col("total")).alias("p"))


class CharacterModel:
    """The tables of one language: sorted n-grams with their probability, sorted contexts with what they leave over."""

    def __init__(self, rows: pd.DataFrame):
        self.tables = {}
        for size, part in rows.groupby("size"):
            keys, p = part["gram"].to_numpy(np.int64).view(np.uint64), part["p"].to_numpy()
            order = np.argsort(keys)
            contexts, at = np.unique(keys >> np.uint64(16), return_inverse=True)
            self.tables[size] = keys[order], p[order], contexts, 1 - np.bincount(at, p)
        if ORDER in self.tables:
            self.whole = self.tables[ORDER][0]
            self.logs = np.log(self._probability(self.whole, ORDER))

    @staticmethod
    def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, values[at], missing)

    def _probability(self, wanted: np.ndarray, size: int) -> np.ndarray:
        if size == 0:
            return np.full(len(wanted), 2.0**-16)
        shorter = self._probability(wanted & np.uint64((1 << 16 * (size - 1)) - 1), size - 1)
        keys, p, contexts, left = self.tables[size]
        return self._look_up(keys, p, wanted, 0.0) + self._look_up(contexts, left, wanted >> np.uint64(16), 1.0) * shorter

    def log_perplexity(self, text: str) -> float:
        """Negative log probability of the text's characters, per word that has a letter or digit."""
        wanted, n = np.unique(grams(text), return_counts=True)
        at = np.minimum(np.searchsorted(self.whole, wanted), len(self.whole) - 1)
        known = self.whole[at] == wanted
        total = n[known] @ self.logs[at[known]]
        if not known.all():
            total += n[~known] @ np.log(self._probability(wanted[~known], ORDER))
        return float(-total / max(1, len(re.findall(r"\w\S*", text))))


def fit_characters(docs: DataFrame, min_share: float = MIN_SHARE) -> dict[str, CharacterModel]:
    """A model for each language, from the texts of all documents."""
    table = stage_table(gram_table(docs), "character-grams")
    parts = [discounted(table, ORDER, min_share)]
    for size in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 16 * size) - 1))
        table = table.groupBy("lang", shorter.alias("gram")).agg(F.count("*").alias("n"))
        parts.append(discounted(table, size, min_share))
    rows = pd.concat([p.toPandas() for p in parts])
    return {lang: CharacterModel(part) for lang, part in rows.groupby("lang")}


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """(words, characters in words, symbols, repeated lines, words in repeated runs of three words)."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = Counter(line for line in text.split("\n") if line.strip(SPACES))
    runs = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(runs)) < len(runs):
        times, end = Counter(runs), 0
        for i, run in enumerate(runs):
            if times[run] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    return len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), sum(lines.values()) - len(lines), repeated


def judge_quality(docs: DataFrame, min_words: int = 50, most_repeated: int = 50, band: float = BAND, min_share: float = MIN_SHARE) -> DataFrame:
    """One row per document: its counts, ``log_perplexity``, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than ``min_words`` words or with over
    ``most_repeated`` per cent of them in runs of three that occur again. The
    others are kept if their perplexity lies in the band of their language:
    its median, give or take ``band`` deviations. A document without a
    language is judged by the one that fits its text best. Null texts have no
    words, so they fail. A repeated row gives a repeated result; columns other
    than ``doc_id``, ``text`` and ``lang`` are ignored.
    """
    models = docs.sparkSession.sparkContext.broadcast(fit_characters(docs, min_share))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame([text_counts(t) for t in batch["text"]], columns=counts)
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            out["base_failed"] = (out["n_words"] < min_words) | (100 * out["n_repeat_words"] > most_repeated * out["n_words"])
            fits = []
            for text, lang, failed in zip(batch["text"], batch["lang"], out["base_failed"]):
                tried = [lang] if lang in models.value else list(models.value)
                fits.append((None, None) if failed or not tried else min((models.value[x].log_perplexity(text), x) for x in tried))
            out[["log_perplexity", "model_lang"]] = pd.DataFrame(fits, columns=["p", "l"], dtype=object).to_numpy()
            yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, {', '.join(f'{c} long' for c in counts)}, base_failed boolean, log_perplexity double, model_lang string"
    judged = stage_table(docs.select("doc_id", "text", "lang").mapInPandas(run, schema), "judged")
    quarters = F.percentile_approx("log_perplexity", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.lit(10_000))
    bands = judged.where("log_perplexity is not null").groupBy("model_lang").agg(quarters.alias("q"))
    # The middle half of a normal distribution is 1.349 deviations wide; equal texts leave at least a hundredth.
    width = band * F.greatest((F.col("q")[2] - F.col("q")[0]) / 1.349, F.lit(0.01))
    bands = bands.select("model_lang", (F.col("q")[1] - width).alias("lowest"), (F.col("q")[1] + width).alias("highest"))
    inside = F.coalesce(F.col("log_perplexity").between(F.col("lowest"), F.col("highest")), F.lit(False))
    return judged.join(F.broadcast(bands), "model_lang", "left").withColumn("kept", inside & ~F.col("base_failed"))
