"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Vectors are compared block by block. Of every segment of a vector a block keeps
the mean and the deviation. The products of the means, plus and minus those of
the deviations, bound an inner product, so most rows are ruled out by a few
numbers. What is left is bounded again over shorter segments, and only what
then may still count is scored exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.sources.stored import stage_table

SEGMENTS = (4, 16)
BLOCK_VALUES = 1 << 19  # numbers of a block's vectors
TILE = 64  # anchors compared at once
MATCH = "anchor_id bigint, place int, vec_id bigint, score bigint"


@dataclass(frozen=True)
class Mining:
    """How many positives an anchor has, how many negatives each gets, their band in percent of its score, and the units of 1."""

    positives: int = 5
    negatives: int = 3
    low: int = 50
    high: int = 95
    scale: int = 256


def usable_vectors(rows: DataFrame) -> DataFrame:
    """Rows (vec_id, label, vector) without a null or a number that is not finite; one for each id, the smallest."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = rows.where("vec_id is not null and label is not null").where(finite)
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", F.col("row.label").cast("bigint").alias("label"), "row.vector")


class Block:
    """Vectors in memory with the summaries of their segments, coarse ones first."""

    def __init__(self, table: pa.Table, width: int):
        lists = table["vector"].combine_chunks()
        lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
        self.vectors = np.zeros((len(lists), width))
        self.vectors[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
        self.ids, self.labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        self.levels = []
        for parts in SEGMENTS:
            cut = self.vectors.reshape(len(lists), parts, -1)
            root = np.sqrt(cut.shape[2])
            self.levels.append((cut.mean(2) * root, cut.std(2) * root))


def _promising(score_guess: np.ndarray, allowed: np.ndarray, count: int) -> np.ndarray:
    """Per anchor the ``count`` allowed columns with the highest guess."""
    return np.argpartition(-np.where(allowed, score_guess, -np.inf), count - 1, axis=1)[:, :count]


def best_rows(anchor: Block, own: np.ndarray, block: Block, same_label: bool, bands: np.ndarray, count: int) -> list[tuple]:
    """(anchor_id, band, vec_id, score): the ``count`` highest scores in each band of the anchors ``own``, ties by smaller id.

    ``bands`` holds the least and the largest score of each band, per anchor,
    high bands first. Rows count if they have the anchor's label, or if they have another one.
    """
    rows = np.arange(len(block.ids))
    floor, top, last = bands[:, :, 0].min(1), bands[:, :, 1].max(1), bands[:, -1]
    for level, (means, spread) in enumerate(block.levels):
        own_means, own_spread = (x[own] for x in anchor.levels[level])
        middle, reach = own_means @ means[rows].T, own_spread @ spread[rows].T
        reach += 0.5 + 1e-9 * np.abs(middle)  # for rounding; scores are whole numbers
        counts = (anchor.labels[own][:, None] == block.labels[rows]) == same_label
        counts &= anchor.ids[own][:, None] != block.ids[rows]
        if len(rows) > 4 * count:
            # Scores of a few promising rows raise the floor for all others.
            likely = _promising(middle, counts & (middle <= last[:, 1:]), 2 * count)
            known = np.einsum("ad,akd->ak", anchor.vectors[own], block.vectors[rows[likely]])
            valid = np.take_along_axis(counts, likely, 1) & (known >= last[:, :1]) & (known <= last[:, 1:])
            floor = np.maximum(floor, np.sort(np.where(valid, known, -np.inf), 1)[:, -count])
        rows = rows[(counts & (middle + reach >= floor[:, None]) & (middle - reach <= top[:, None])).any(0)]
    scores = anchor.vectors[own] @ block.vectors[rows].T
    counts = (anchor.labels[own][:, None] == block.labels[rows]) == same_label
    counts &= (anchor.ids[own][:, None] != block.ids[rows]) & (scores >= floor[:, None]) & (scores <= top[:, None])
    found = []
    for i, a in enumerate(own):
        some = np.flatnonzero(counts[i])
        some = some[np.lexsort((block.ids[rows[some]], -scores[i, some]))]
        ranked = scores[i, some]
        for band, (least, most) in enumerate(bands[i]):
            first = np.searchsorted(-ranked, -most)
            found += [(int(anchor.ids[a]), band, int(block.ids[rows[r]]), int(scores[i, r])) for r in some[first : first + count] if scores[i, r] >= least]
    return found


def _in_blocks(anchors: DataFrame, rows: DataFrame, blocks: int, groups: int, search, width: int) -> DataFrame:
    """``search(anchor block, row block)`` for every pair of a group of anchors and a block of rows, each pair a task's unit."""
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = anchors.select(*(F.col(c).alias(c) for c in anchors.columns))  # both sides stem from one table; cogroup needs them apart
    left = own.withColumn("group", place(groups)).withColumn("block", every(blocks))
    right = rows.withColumn("block", place(blocks)).withColumn("group", every(groups))

    def compare(some: pa.Table, others: pa.Table) -> pa.Table:
        found = search(some, Block(some, width), Block(others, width)) if len(some) and len(others) else []
        names = ["anchor_id", "place", "vec_id", "score"]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
        return pa.table([pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds)], names=names)

    return left.groupBy("group", "block").cogroup(right.groupBy("group", "block")).applyInArrow(compare, MATCH)


def _ranked(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The ``count`` best rows of every key over all blocks, numbered from 1 in ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, mining: Mining = Mining()) -> DataFrame:
    """Per anchor and positive the closest rows of other labels within the band, ranked from 1.

    ``rows`` has ``vec_id``, ``label`` and ``vector``. Every number x of a vector
    becomes floor(scale * x), so scores, their inner products, are exact and ties real. Rows that ``usable_vectors`` leaves out take no
    part. A shorter vector counts as if it went on with zeros. Positives without a
    negative in the band give no row. Scores have to stay below 2^53.
    """
    whole = F.transform("vector", lambda x: F.floor(mining.scale * x.cast("double")).cast("double"))
    rows = stage_table(usable_vectors(rows).withColumn("vector", whole), "vectors")
    size = rows.agg(F.count("*").alias("n"), F.count_if(is_anchor).alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    width = -(-max(1, size["width"] or 0) // SEGMENTS[-1]) * SEGMENTS[-1]  # zeros at the end change no score
    share = max(1, BLOCK_VALUES // width)
    blocks, groups = -(-max(1, size["n"]) // share), -(-max(1, size["anchors"]) // share)
    anchors = rows.where(is_anchor)

    def in_tiles(anchor: Block, block: Block, same_label: bool, bands: np.ndarray, count: int) -> list[tuple]:
        order = np.argsort(anchor.labels, kind="stable")
        tiles = np.split(order, range(TILE, len(order), TILE))
        return [match for own in tiles for match in best_rows(anchor, own, block, same_label, bands[own], count)]

    def positives(_, anchor: Block, block: Block) -> list[tuple]:
        return in_tiles(anchor, block, True, np.tile([-np.inf, np.inf], (len(anchor.ids), 1, 1)), mining.positives)

    def negatives(some: pa.Table, anchor: Block, block: Block) -> list[tuple]:
        scores = np.full((len(some), mining.positives), -1)  # the band of a negative score is empty
        for i, known in enumerate(some["positives"].to_pylist()):
            scores[i, : len(known)] = known
            scores[i, len(known) :] = known[-1]
        bands = np.stack([-(-mining.low * scores // 100), mining.high * scores // 100], 2)
        return in_tiles(anchor, block, False, bands.astype(float), mining.negatives)

    near = _ranked(_in_blocks(anchors, rows, blocks, groups, positives, width), ["anchor_id"], mining.positives)
    near = stage_table(near.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    scores = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "positive_score"))), lambda p: p["positive_score"]).alias("positives"))
    far = _ranked(_in_blocks(anchors.join(scores, "vec_id"), rows, blocks, groups, negatives, width), ["anchor_id", "place"], mining.negatives)
    far = far.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
    return near.join(far, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
