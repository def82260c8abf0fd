"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; bit ``i`` is set when more than half of
its shingles' hashes have it set. Two fingerprints link when they differ in
at most ``max_bits`` bits, and documents joined by links form one component.

Candidates come from the pigeonring principle. Lay the 64 bits out as a ring
of eight segments. If two fingerprints differ in at most ``d`` bits, some
segment starts a chain in which the first ``l`` segments together differ in
at most ``l * d / 8`` bits, for every ``l`` up to 8. The first segments of
such a chain are therefore equal, and in those after them at most one bit
differs, so that one half of them is equal too. Those equal bits are the key
under which fingerprints meet; a pair that meets is then held against the
whole chain, whose last link is the full distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from panelcast.llm.components import connected_components
from panelcast.sources.stored import stage_table

SEGMENTS, SEGMENT_BITS = 8, 8
# Fingerprints of one key that are compared in one task; more are compared block by block.
BLOCK = 50_000
# Shingles whose hash bits are counted at a time, so that memory doesn't grow with the text.
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, width: int = 3) -> int:
    """The unsigned SimHash of a text over shingles of ``width`` words, repeats included; 0 without words."""
    words = (text or "").encode().lower().split()  # on bytes, only A-Z and ASCII white space count
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else iter([b" ".join(words)])
    n = max(1, len(words) - width + 1) if words else 0
    counts = np.zeros(64, np.int64)
    for start in range(0, n, SHINGLES_AT_ONCE):
        size = min(SHINGLES_AT_ONCE, n - start)
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42, size)), ">u8", size)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(size, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """(doc_id, fp) of every document; ``fp`` holds the 64 bits as a signed long."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([fingerprint(t, width) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fp": bits.view(np.int64)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, fp long")


def chain_budgets(max_bits: int) -> list[int]:
    """Bits in which the first 1, 2, ... 8 segments of a chain may differ together."""
    return [length * max_bits // SEGMENTS for length in range(1, SEGMENTS + 1)]


def _keys(max_bits: int) -> F.Column:
    """The join keys of column ``fp``: for each start of a chain, its equal segments and one half of the next."""
    budgets = chain_budgets(max_bits)
    equal, one_off = budgets.count(0) * SEGMENT_BITS, budgets.count(1) * SEGMENT_BITS
    keys = []
    for start in range(SEGMENTS):
        turn = start * SEGMENT_BITS
        ring = F.shiftleft("fp", turn).bitwiseOR(F.shiftrightunsigned("fp", 64 - turn)) if turn else F.col("fp")
        head = F.shiftrightunsigned(ring, 64 - equal) if equal else F.lit(0).cast("long")
        for half in (0, 1):
            part = F.shiftrightunsigned(F.shiftleft(ring, equal + half * (one_off // 2)), 64 - one_off // 2) if one_off else F.lit(0).cast("long")
            keys.append(F.struct(F.lit(start).alias("start"), F.lit(half).alias("half"), head.alias("head"), part.alias("part")))
    return F.array(*keys)


def spanning_links(fps: np.ndarray, start: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all links of this chain start do, at most one per fingerprint."""
    turn = np.uint64(start * SEGMENT_BITS)
    ring = (fps << turn) | (fps >> (np.uint64(64) - turn)) if start else fps
    chain = [(np.uint64(64 - SEGMENT_BITS * (i + 1)), allowed) for i, allowed in enumerate(chain_budgets(max_bits))]
    chain = [step for step, after in zip(chain, [*chain[1:], (None, None)]) if step[1] != after[1]]
    unseen, left, right = np.arange(len(fps)), [], []
    while unseen.size > 1:
        root, unseen = unseen[0], unseen[1:]
        waiting = [root]
        while waiting and unseen.size:
            apart = ring[waiting.pop()] ^ ring[unseen]
            near = np.ones(unseen.size, bool)
            for shift, allowed in chain:
                near &= np.bitwise_count(apart >> shift) <= allowed
            found, unseen = unseen[near], unseen[~near]
            waiting.extend(found)
            left.append(np.full(found.size, fps[root]))
            right.append(fps[found])
    empty = np.empty(0, np.uint64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def _links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): links between different fingerprints that hold each component together."""
    keyed = distinct.select("fp", F.explode(_keys(max_bits)).alias("key"))
    shared = keyed.groupBy("key").count().where("count > 1").select("key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    # Each block of a key meets each other block once; a key with one block has one group.
    groups = (
        keyed.join(shared, "key")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list("fp").alias("fps"))
        .select(F.col("key.start").alias("start"), "fps")
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [spanning_links(np.asarray(fps, np.int64).view(np.uint64), start, max_bits) for start, fps in zip(batch["start"], batch["fps"])]
            if found:
                a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
                yield pd.DataFrame({"a": a, "b": b})

    return groups.mapInPandas(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, width: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` has 16 lower-case hex digits; ``component_id`` is the
    smallest ``doc_id`` reachable over links, the document itself included.
    Null and wordless texts have fingerprint zero and link like any other. A
    repeated row gives a repeated result row. ``max_bits`` may be 0 to 7.
    Other columns are ignored.
    """
    if not 0 <= max_bits < SEGMENTS:
        raise ValueError(f"max_bits must be from 0 to {SEGMENTS - 1}")
    rows = stage_table(fingerprints(docs, width), "fingerprints")
    distinct = rows.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = connected_components(_links(distinct, max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = rooted.join(smallest, "root").select("fp", "component_id")
    return rows.join(classes, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
