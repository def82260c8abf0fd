"""Find benchmark items that leaked into documents, edits included.

An item of ``m`` words counts as leaked where a passage of the document is at
most ``k`` word edits away from it. Split the item into ``k + 1`` pieces:
``k`` edits can't touch them all, so one piece stands in the passage
unchanged. Pieces are looked up in every document, and each hit is verified
with Myers' bit-parallel edit distance over the words around it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words of a piece that are looked up; the rest of a longer one is compared at the place found.
HEAD_WORDS = 5
# Scripts written without spaces between words: each character counts as a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
WORD = re.compile(rf"[^\W{UNSPACED}]+|\w")
# Item text that one pass over the documents carries to every task.
PASS_BYTES = 16 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[str]:
    """Lower-case words; punctuation and spacing don't count as differences."""
    return WORD.findall((text or "").lower())


def error_budget(n_words: int, similarity: float) -> int:
    """Word edits an item may have: the share that ``similarity`` leaves, but one word has to stay."""
    return min(int((1 - similarity) * n_words + 1e-9), n_words - 1)


def pieces(n_words: int, budget: int) -> list[tuple[int, int]]:
    """(start, end) of ``budget + 1`` pieces whose lengths differ by at most one."""
    cuts = [i * n_words // (budget + 1) for i in range(budget + 2)]
    return list(zip(cuts, cuts[1:]))


def best_match(item: list[int], passage: list[int]) -> tuple[int, int]:
    """(distance, end) of the part of ``passage`` with the fewest word edits from ``item`` (Myers 1999)."""
    where: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item):
        where[word] |= 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best = (distance, 0)
    for end, word in enumerate(passage, 1):
        equal = where.get(word, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right_up, right_down = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(right_up & last) - bool(right_down & last)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up, down = right_down | ~(diagonal | right_up) & full, right_up & diagonal
        best = min(best, (distance, end))
    return best


class ItemSearch:
    """Looks up the pieces of a set of items in documents."""

    def __init__(self, items: list[tuple[object, str]], similarity: float):
        self.word_ids: dict[str, int] = {}
        self.items, heads = [], defaultdict(lambda: defaultdict(list))
        for key, text in items:
            ids = [self.word_ids.setdefault(w, len(self.word_ids) + 1) for w in words_of(text)]
            budget = error_budget(len(ids), similarity)
            if budget < 0:
                continue
            for start, end in pieces(len(ids), budget):
                width = min(end - start, HEAD_WORDS)
                head = int(self._windows(np.array(ids[start : start + width], np.uint64), width)[0])
                heads[width][head].append((len(self.items), start, ids[start:end]))
            self.items.append((key, ids, budget))
        self.heads = {width: (np.sort(np.fromiter(found, np.uint64, len(found))), dict(found)) for width, found in heads.items()}

    @staticmethod
    def _windows(ids: np.ndarray, width: int) -> np.ndarray:
        """A hash of every run of ``width`` words."""
        out = np.zeros(max(0, len(ids) - width + 1), np.uint64)
        for i in range(width):
            out = (out ^ ids[i : i + len(out)]) * MIX
            out ^= out >> np.uint64(29)
        return out

    def search(self, text: str | None) -> Iterator[tuple[object, int, int, int]]:
        """(item, distance, words of the item, end word) of every item found in the text, at its best place."""
        words = words_of(text)
        ids = np.fromiter((self.word_ids.get(w, 0) for w in words), np.uint64, len(words))
        around = defaultdict(list)
        for width, (heads, by_head) in self.heads.items():
            hashes = self._windows(ids, width)
            at = np.minimum(np.searchsorted(heads, hashes), len(heads) - 1)
            for place in np.flatnonzero(heads[at] == hashes).tolist():
                for number, start, piece in by_head[int(hashes[place])]:
                    if ids[place : place + len(piece)].tolist() == piece:
                        around[number].append(place - start)
        for number, starts in around.items():
            key, item, budget = self.items[number]
            found, low, high, own = [], None, None, set(item)
            for start in [*sorted(set(starts)), None]:  # hits whose passages overlap are verified together
                if low is not None and (start is None or start - budget > high):
                    passage = ids[low:high].tolist()
                    if sum(map(own.__contains__, passage)) >= len(item) - budget:  # else too few words of the item are there
                        distance, end = best_match(item, passage)
                        found.append((distance, low + end))
                    low = None
                if start is not None:
                    low = max(0, start - budget) if low is None else low
                    high = start + len(item) + budget
            distance, end = min(found, default=(budget + 1, 0))
            if distance <= budget:
                yield key, distance, len(item), end


def find_leaks(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, distance, item_words, end_word) for every document and item that it holds.

    ``distance`` counts word edits and ``end_word`` is the number of document
    words up to the end of the passage. An item may have edits in up to
    ``1 - similarity`` of its words, rounded down. Items without words and
    null texts match nothing; an item that stands in a document several times
    gives one row. Repeated documents or items give repeated rows. Other
    columns are ignored. Items travel to the tasks in groups of at most
    ``PASS_BYTES``, each with a pass over the documents of its own.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // PASS_BYTES) or 1
    out_schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}, distance int, item_words int, end_word int"

    def one_pass(number: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).select("item_id", "text")
        search = ItemSearch([(r["item_id"], r["text"]) for r in part.toLocalIterator()], similarity)

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(doc, *found) for doc, text in zip(batch["doc_id"], batch["text"]) for found in search.search(text)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "distance", "item_words", "end_word"])

        return docs.select("doc_id", "text").mapInPandas(run, out_schema)

    out = one_pass(0)
    for number in range(1, passes):
        out = out.unionByName(one_pass(number))
    return out
