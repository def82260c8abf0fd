"""Interleave the blocks of several sources so that every prefix keeps to target weights.

Each source's documents are cut into blocks of about equal bytes. Block ``j``
(from 0) of a source with weight ``w`` is released at time ``j / w`` and due
at ``(j + 1) / w``, both in whole slots. In every slot the released block with
the earliest deadline goes next. With weights that add up to one, no block is
late, so at any time a source is less than one block away from its share.

The schedule covers all blocks there are. It needs only the number of blocks
of each source, and holds one number for each block, not for each document.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.numbering import restored, running_start, set_aside

BLOCK_BYTES = 1 << 20
# Weights become whole numbers that add up to about this, so that times are exact.
WHOLE = 1 << 62
# Schedules of up to so many blocks are sent to every task.
SENT_BLOCKS = 1 << 20


def text_bytes() -> Column:
    """UTF-8 bytes of column ``text`` (null: none) and one for its end."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")


def tempered_weights(docs: DataFrame, power: float = 0.5) -> DataFrame:
    """(source, weight): each source's bytes to a power below one, which lifts small sources."""
    return docs.groupBy("source").agg(F.pow(F.sum(text_bytes()), F.lit(power)).alias("weight"))


def block_slots(weights: list[float], blocks: list[int]) -> list[np.ndarray]:
    """For each source, the slot of each of its blocks."""
    largest = max(weights, default=1.0)
    scaled = [w / largest for w in weights]
    share = WHOLE / sum(scaled) if scaled else 0
    whole = [max(1, n, int(w * share)) for w, n in zip(scaled, blocks)]  # no slot exceeds 64 bits
    total = sum(whole)
    slots = [np.zeros(n, np.int64) for n in blocks]
    waiting = [(0, i, 0) for i, n in enumerate(blocks) if n]  # (release, source, block)
    released: list[tuple[int, int, int]] = []  # (deadline, source, block)
    slot = 0
    while waiting or released:
        if not released:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, i, block = heapq.heappop(waiting)
            heapq.heappush(released, (-(-(block + 1) * total // whole[i]), i, block))
        _, i, block = heapq.heappop(released)
        slots[i][block] = slot
        slot += 1
        if block + 1 < blocks[i]:
            heapq.heappush(waiting, ((block + 1) * total // whole[i], i, block + 1))
    return slots


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with ``mix_block`` (the block in its source) and ``mix_slot`` (the block's place in the mix).

    Reading by ``mix_slot`` gives the target mix. ``weights`` has (source,
    weight); without it, sources weigh by the square root of their bytes.
    Every document has one place: where a source runs out, its later slots
    stay empty and the others go on at the same ratio to each other. A null
    source is a source of its own; sources without a positive weight come
    last, in blocks that share one slot after all others'. A document longer
    than a block takes the time of the blocks it covers. Columns of these
    names that ``docs`` has are replaced.
    """
    named = F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name"))
    weights = (tempered_weights(docs) if weights is None else weights).where("weight > 0").select(named.alias("_source"), "weight")
    sizes = docs.groupBy(named.alias("_source")).agg(F.sum(text_bytes()).alias("bytes"))
    sources = weights.join(sizes, "_source", "left").select("_source.*", "weight", F.coalesce("bytes", F.lit(0)).alias("bytes")).sort("none", "name").collect()
    slots = block_slots([float(r["weight"]) for r in sources], [-(-r["bytes"] // block_bytes) for r in sources])
    of_source = np.repeat(np.arange(len(slots)), [len(s) for s in slots])
    spark = docs.sparkSession
    numbers = spark.createDataFrame(pa.table({
        "none": pa.array([r["none"] for r in sources], pa.bool_()), "name": pa.array([r["name"] for r in sources], pa.string()), "_number": pa.array(range(len(sources)), pa.int64()),
    })).select(F.struct("none", "name").alias("_source"), "_number")
    schedule = spark.createDataFrame(pa.table({
        "_number": pa.array(of_source, pa.int64()), "mix_block": pa.array(np.concatenate([np.arange(len(s)) for s in slots] or [[]]), pa.int64()), "_slot": pa.array(np.concatenate(slots or [[]]), pa.int64()),
    }))

    placed = running_start(set_aside(docs, ["doc_id", "source", "text"]).withColumn("_source", named), ["_source"], ["doc_id"], text_bytes(), "_start")
    placed = placed.withColumn("mix_block", F.floor(F.col("_start") / block_bytes)).join(F.broadcast(numbers), "_source", "left")
    placed = placed.join(F.broadcast(schedule) if len(of_source) <= SENT_BLOCKS else schedule, ["_number", "mix_block"], "left")
    kept = restored([c for c in docs.columns if c not in ("mix_block", "mix_slot")])
    return placed.select(*kept, "mix_block", F.coalesce("_slot", F.lit((1 << 63) - 1)).alias("mix_slot"))


def in_mixed_order(docs: DataFrame, weights: DataFrame | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows and columns of ``docs``, sorted into the target mix across partitions."""
    mixed = mix_sources(set_aside(docs, ["doc_id", "source", "text"]), weights, block_bytes)
    return mixed.orderBy("mix_slot", F.xxhash64("doc_id")).select(*restored(docs.columns))
