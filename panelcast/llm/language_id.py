"""Language of a text by word frequencies, with character n-grams for unknown words.

A known word adds its log frequency in each language. An unknown word is
split into its longest character n-grams that some language knows: first
those of four characters, then of three, and so on down to single ones.

Words and n-grams count as known from a minimum share of a language's words
or n-grams on. That bounds the model: a language can't have more than
``1 / min_share`` of either, however much text it was learned from.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.sources.stored import stage_table

# A run of letters.
WORD = r"[^\W\d_]+"
LONGEST_GRAM = 4
# Documents whose words a task counts at a time.
DOCUMENTS_AT_ONCE = 1000
MIN_SHARE = 1e-5
# Unknown words whose scores a task remembers.
REMEMBERED = 200_000
UNDETERMINED = "und"


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, word, n) over all documents that have a language."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = re.compile(WORD).findall
        for batch in batches:
            for start in range(0, len(batch), DOCUMENTS_AT_ONCE):
                for lang, texts in batch[start : start + DOCUMENTS_AT_ONCE].groupby("lang")["text"]:
                    found: Counter = Counter()
                    for text in texts:
                        found.update(find(text.lower()))
                    yield pd.DataFrame({"lang": lang, "word": list(found), "n": list(found.values())})

    rows = docs.where("lang is not null and text is not null").select("lang", "text").mapInPandas(run, "lang string, word string, n long")
    return rows.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def gram_counts(words: DataFrame) -> DataFrame:
    """(lang, size, term, n): character n-grams of all words, with a space before and after each word."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, part in batch.groupby("lang"):
                letters = np.frombuffer(f" {' '.join(part['word'])} ".encode("utf-32-le"), np.uint32)
                times = np.append(np.repeat(part["n"].to_numpy(), part["word"].str.len() + 1), part["n"].iloc[-1])
                for size in range(1, LONGEST_GRAM + 1):
                    spots = np.lib.stride_tricks.sliding_window_view(letters, size)
                    inside = (spots[:, 1:-1] != 32).all(1) & (spots != 32).any(1)  # no space but at an end
                    spots, weights = spots[inside], times[: len(inside)][inside]
                    hashed = np.zeros(len(spots), np.uint64)
                    for i in range(size):
                        hashed = (hashed ^ spots[:, i]) * np.uint64(0x9E3779B97F4A7C15)
                    _, first, which = np.unique(hashed, return_index=True, return_inverse=True)
                    terms = np.ascontiguousarray(spots[first]).view(f"<U{size}")[:, 0]
                    yield pd.DataFrame({"lang": lang, "size": size, "term": terms, "n": np.bincount(which, weights).astype(np.int64)})

    return words.mapInPandas(run, "lang string, size int, term string, n long").groupBy("lang", "size", "term").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Log frequencies by word and n-gram, one value per language, in order of ``languages``."""

    def __init__(self, terms: pd.DataFrame, min_share: float):
        """``terms``: lang, size (0: words), term, share."""
        self.languages = sorted(terms["lang"].unique())
        lang = {name: i for i, name in enumerate(self.languages)}
        self.unseen = np.float32(np.log(min_share / 10))
        # Row numbers by size and term; the last row is for words of which nothing is known.
        self.places: list[dict[str, int]] = [{} for _ in range(LONGEST_GRAM + 1)]
        keys: dict[tuple[int, str], int] = {}
        at = [keys.setdefault(key, len(keys)) for key in zip(terms["size"], terms["term"])]
        for (size, term), place in keys.items():
            self.places[size][term] = place
        self.logs = np.full((len(keys) + 1, len(lang)), self.unseen, np.float32)
        self.logs[at, terms["lang"].map(lang).to_numpy(int)] = np.log(terms["share"])

    def rows_of(self, word: str) -> list[int]:
        """The row of a known word, or those of the longest n-grams that are known."""
        place = self.places[0].get(word)
        if place is not None:
            return [place]
        word = f" {word} "
        for size in range(LONGEST_GRAM, 0, -1):
            get = self.places[size].get
            known = [p for i in range(len(word) - size + 1) if (p := get(word[i : i + size])) is not None]
            if known:
                return known
        return [len(self.logs) - 1]

    def predict(self, texts: Iterator[str | None]) -> Iterator[tuple[str, float]]:
        """(language, probability) of each text."""
        find, found = re.compile(WORD).findall, {}
        for text in texts:
            words = find((text or "").lower())
            if not self.languages or not any(letter.isalpha() for word in words for letter in word):  # ends at the first
                yield UNDETERMINED, 0.0
                continue
            rows = []
            for word in words:
                own = found.get(word)
                if own is None:
                    own = found[word] = self.rows_of(word)
                rows.append(own)
            sizes = np.fromiter(map(len, rows), np.int64, len(rows))
            picked = np.fromiter(chain.from_iterable(rows), np.int64, sizes.sum())
            total = np.repeat(1 / sizes, sizes) @ self.logs[picked]  # a word's n-grams count as one word together
            odds = np.exp(total - total.max())
            best = int(odds.argmax())
            yield self.languages[best], float(odds[best] / odds.sum())
            if len(found) >= REMEMBERED:
                found = {}


def fit_languages(docs: DataFrame, min_share: float = MIN_SHARE) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of all documents; rows without either teach nothing."""
    words = stage_table(word_counts(docs), "language-words")
    terms = words.select("lang", F.lit(0).alias("size"), F.col("word").alias("term"), "n").unionByName(stage_table(gram_counts(words), "language-grams"))
    totals = terms.groupBy("lang", "size").agg(F.sum("n").alias("all"))
    known = terms.join(F.broadcast(totals), ["lang", "size"]).withColumn("share", F.col("n") / F.col("all")).where(F.col("share") >= min_share)
    return LanguageModel(known.select("lang", "size", "term", "share").toPandas(), min_share)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, its probability among the learned languages.

    Null texts, texts without a letter, and all texts under a model that
    learned nothing give ``und`` and 0. Ties go to the language first in the
    alphabet. Columns of these names that ``docs`` has are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(list(shared.value.predict(texts)), columns=["lang_pred", "score"])

    return docs.withColumn("_language", predict("text")).withColumns({c: F.col(f"_language.{c}") for c in ("lang_pred", "score")}).drop("_language")
