"""Packed sequences: an exact round trip of all tokens, within all limits and with little padding."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from panelcast.llm.packing import Limits, pack_examples, tokenize_examples


def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def ids_of(texts):
    encoder = Tokenizer.from_str(tokenizer())
    encoder.encode_special_tokens = True
    return [encoder.encode(t, add_special_tokens=False).ids for t in texts]


def as_ids(binary):
    return np.frombuffer(bytes(binary), "<u4").tolist()


def test_ids_equal_those_of_the_tokenizer_file(spark):
    texts = ["", "It's  two\n\n  spaces\t", "naïve 東京 🙂 don't", "<|endoftext|>", "a" * 3000 + " b", "x1" * 200, "  wide  \r\n end   ", "I'LL we'll 12345"]
    rows = spark.createDataFrame([(i, t, "Say: ") for i, t in enumerate(texts)] + [(99, None, None)], "id int, text string, ask string")
    got = {r.id: as_ids(r.ids) for r in tokenize_examples(rows, "id", tokenizer()).collect()}
    assert got == {i: [*ids, 0] for i, ids in enumerate(ids_of(texts))} | {99: [0]}
    asked = {r.id: (as_ids(r.ids), r.loss_tokens) for r in tokenize_examples(rows, "id", tokenizer(), prompt="ask").collect()}
    prompt = ids_of(["Say: "])[0]
    assert asked == {i: (prompt + [*ids, 0], len(ids) + 1) for i, ids in enumerate(ids_of(texts))} | {99: ([0], 1)}


def test_every_token_is_placed_once_within_all_limits(spark):
    pick = random.Random(5)
    sizes = [pick.choice([1, 2, 7, 40, 64, 65, 300, 3000]) for _ in range(3000)] + [0]
    examples = [(i, np.arange(n, dtype="<u4").tobytes(), pick.randint(0, n)) for i, n in enumerate(sizes)]
    limits = Limits(tokens=64, segments=4, loss_tokens=40)
    frame = spark.createDataFrame([(i, bytearray(b), n) for i, b, n in examples], "id int, ids binary, loss_tokens bigint").repartition(3)
    pieces = pack_examples(frame, "id", limits).collect()
    loss = {i: len(b) // 4 - n for i, b, n in examples}  # where an example's loss begins
    rebuilt, filled = {}, {}
    for p in sorted(pieces, key=lambda p: (p.id, p.start)):
        assert p.start == len(rebuilt.setdefault(p.id, [])) and p.length > 0 and p.example_tokens == sizes[p.id]
        rebuilt[p.id] += as_ids(p.ids)
    assert rebuilt == {i: list(range(n)) for i, n in enumerate(sizes) if n}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        tokens, segments, bearing = filled.get(p.sequence_id, (0, 0, 0))
        assert p.offset == tokens
        filled[p.sequence_id] = (tokens + p.length, segments + 1, bearing + max(0, p.start + p.length - max(p.start, loss[p.id])))
    assert all(t <= 64 and s <= 4 and b <= 40 for t, s, b in filled.values())


def test_little_padding_and_repeated_rows(spark):
    pick = random.Random(6)
    rows = [(1 + i % 500, bytearray(4 * pick.randint(1, 900)), 0) for i in range(2500)]
    pieces = pack_examples(spark.createDataFrame(rows, "id int, ids binary, loss_tokens bigint").coalesce(1), "id").collect()
    assert sum(p.length for p in pieces) == sum(len(b) for _, b, _ in rows) // 4
    full = -(-sum(p.length for p in pieces) // 1024)
    assert len({p.sequence_id for p in pieces}) == full
    assert pack_examples(spark.createDataFrame([], "id int, ids binary, loss_tokens bigint"), "id").collect() == []
