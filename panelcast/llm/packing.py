"""Packs tokenised examples into training sequences of a fixed length.

Every sequence has room for so many tokens, so many examples and so many
tokens that bear loss. The next example for a sequence is the one that fits and
whose needs point most the way of the room left: the largest dot product of
both, each measured against its limit. Where nothing fits any more, the best
example is cut and its rest goes on to a later sequence, so that only the last
sequence of a task has padding.

Every task packs the examples it reads. So nothing is shuffled, and a source
that holds most of the rows spreads as the input does.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level BPE splits a text before it merges: contractions, words, numbers, signs, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_WORD = re.compile(r"(?<!\S)\S{1000}")
EXAMPLES_AT_ONCE = 2048
TEXTS_AT_ONCE = 256


@dataclass(frozen=True)
class Limits:
    """What a sequence has room for."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024


class ByteTokenizer:
    """Token ids of a byte-level BPE file in the JSON format of ``tokenizers``."""

    def __init__(self, spec: str):
        import tiktoken
        from tokenizers import Tokenizer

        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        parts = json.loads(spec)
        special = {t["content"] for t in parts["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in parts["model"]["vocab"].items() if token not in special}
        self.ranks = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.merges = Tokenizer.from_str(spec)
        self.merges.encode_special_tokens = True

    def ids(self, text: str) -> list[int]:
        """Ids of ``text``, special tokens taken as plain text; both encoders give the same, each has texts it is slow on."""
        if LONG_WORD.search(text):
            return self.merges.encode(text, add_special_tokens=False).ids
        return self.ranks.encode_ordinary(text)


def tokenize_examples(rows: DataFrame, key: str, spec: str, text: str = "text", prompt: str | None = None, end_id: int = 0) -> DataFrame:
    """``key``, ``ids`` (little-endian, four bytes each) and ``loss_tokens`` of every row.

    An example is its prompt, if there is one, then its text and ``end_id``.
    All but the prompt bears loss. Null texts and prompts count as empty.
    ``spec`` is the content of a tokenizer file, a few megabytes.
    """
    shared = rows.sparkSession.sparkContext.broadcast(spec)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = ByteTokenizer(shared.value)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[at : at + TEXTS_AT_ONCE]
                before = [tokenizer.ids(t) if t else [] for t in part["prompt"]]
                after = [[*tokenizer.ids(t), end_id] for t in part["text"]]
                packed = [np.array(a + b, "<u4").tobytes() for a, b in zip(before, after)]
                yield pd.DataFrame({key: part["key"], "ids": packed, "loss_tokens": [len(b) for b in after]})

    inputs = rows.select(F.col(key).alias("key"), F.coalesce(F.lit(None) if prompt is None else prompt, F.lit("")).alias("prompt"), F.coalesce(text, F.lit("")).alias("text"))
    return inputs.mapInPandas(encode, f"`{key}` {rows.schema[key].dataType.simpleString()}, ids binary, loss_tokens bigint")


class Packer:
    """Sequences of one task, filled from a pool of examples whose loss-bearing tokens come last."""

    def __init__(self, limits: Limits):
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.sequence = 0

    def _cut(self, need: np.ndarray, room: np.ndarray) -> int:
        """The most tokens from the front of an example that the room allows."""
        return int(min(need[0], room[0], need[0] - need[2] + room[2]))

    def pack(self, tokens: np.ndarray, loss: np.ndarray, last: bool) -> tuple[list[tuple[int, int, int, int, int]], np.ndarray]:
        """Pieces (example, start, length, sequence, offset), and how much of each example is placed.

        Unless this is the ``last`` pool, the examples that can't fill a sequence any more are left for the next one.
        """
        need = np.stack([tokens, np.ones(len(tokens)), loss], 1).astype(float)
        start, pieces = np.zeros(len(tokens), np.int64), []
        left = need.sum(0)
        while left[0] > 0 and (last or (left >= self.limits).any()):
            room, offset = self.limits.copy(), 0
            while left[0] > 0 and room[0] > 0 and room[1] > 0:
                able = (need[:, 0] > 0) & ((room[2] > 0) | (need[:, 0] > need[:, 2]))
                if not able.any():
                    break
                fit = able & (need[:, 0] <= room[0]) & (need[:, 2] <= room[2])
                match = np.where(fit if fit.any() else able, need @ (room / self.limits**2), -1.0)
                best = int(match.argmax())
                length = self._cut(need[best], room)
                pieces.append((best, int(start[best]), length, self.sequence, offset))
                used = np.array([length, 1, max(0.0, length - (need[best, 0] - need[best, 2]))])
                start[best] += length
                offset += length
                room -= used
                need[best] -= used * [1, 0, 1]
                left -= used * [1, need[best, 0] == 0, 1]
            self.sequence += 1
        return pieces, start


def pack_examples(examples: DataFrame, key: str, limits: Limits = Limits()) -> DataFrame:
    """The pieces of all examples by sequence: ``key``, start, length, ids, example_tokens, sequence_id, offset.

    ``examples`` has the columns of ``tokenize_examples``. ``start`` counts the
    example's tokens before the piece, ``offset`` those before it in its
    sequence. An example without tokens gives no piece. Rows that repeat are packed each.
    """
    if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
        raise ValueError("every limit has to be 1 or more")

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer, first = Packer(limits), TaskContext.get().partitionId() << 40
        waiting: list[tuple] = []  # key, ids, loss tokens, tokens placed so far

        def packed(last: bool) -> pd.DataFrame:
            nonlocal waiting
            size = np.array([len(ids) // 4 for _, ids, _, _ in waiting], np.int64)
            done = np.array([at for *_, at in waiting], np.int64)
            loss = np.minimum([n for _, _, n, _ in waiting], size - done)
            pieces, placed = packer.pack(size - done, loss, last)
            rows = [(waiting[i][0], int(done[i]) + at, n, waiting[i][1][4 * (done[i] + at) : 4 * (done[i] + at + n)], int(size[i]), first + s, offset) for i, at, n, s, offset in pieces]
            waiting = [(*w[:3], int(at)) for w, at, n in zip(waiting, done + placed, size) if at < n]
            return pd.DataFrame(rows, columns=[key, "start", "length", "ids", "example_tokens", "sequence_id", "offset"])

        for batch in batches:
            for row in batch.itertuples(index=False, name=None):
                waiting.append((*row, 0))
                if len(waiting) >= EXAMPLES_AT_ONCE:
                    yield packed(last=False)
        if waiting:
            yield packed(last=True)

    kind = examples.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, start bigint, length bigint, ids binary, example_tokens bigint, sequence_id bigint, offset bigint"
    return examples.select(key, "ids", "loss_tokens").mapInPandas(fill, schema)
