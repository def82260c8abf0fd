"""Shards of near-equal bytes by a k-d tree over document metadata.

Every node of the tree is cut at the weighted median of the dimension in
which its documents spread most, until leaves reach the target size. So
documents in a shard resemble each other in length, language and source, and
a reader that filters on those opens few shards.

The tree is built from a summary: the bytes of all texts with equal metadata
whose hashes share their leading bits. Metadata that hold more bytes get more
bits, so the summary has some hundreds of rows a shard, however many documents
there are. Documents are placed once, when the tree is complete. Equal texts
have one place: that of the copy with the smallest metadata.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.numbering import restored, set_aside
from panelcast.llm.source_mix import text_bytes
from panelcast.sources.stored import stage_table

DIGIT_BITS = 16
TOP = (1 << DIGIT_BITS) - 1
DIMENSIONS = 3
HASH_BITS = 2 * DIGIT_BITS
CELLS_PER_SHARD = 512
BROADCAST_NODES = 1_000_000


def document_place() -> Column:
    """Language, source and length, each from 0 to 65535, in one number.

    Names are placed by a checksum, lengths by quarters of a doubling.
    """
    lang, source = (F.shiftrightunsigned(F.crc32(F.coalesce(c, F.lit("")).cast("binary")), 32 - DIGIT_BITS) for c in ("lang", "source"))
    length = F.least(F.floor(F.log2(text_bytes().cast("double")) * 4) * 512, F.lit(TOP))
    return F.shiftleft(F.shiftleft(lang, DIGIT_BITS) + source, DIGIT_BITS) + length


def summarise(texts: DataFrame, target_bytes: int) -> DataFrame:
    """``texts`` (``_text``, ``_place``, ``_size``) with ``_cell``: the leading bits of the hash, as many as its place has use for."""
    places = texts.groupBy("_place").agg(F.sum("_size").alias("_all"))
    bits = F.ceil(F.log2(F.col("_all") * (CELLS_PER_SHARD / target_bytes)))
    width = F.pow(F.lit(2.0), HASH_BITS - F.greatest(F.lit(0), F.least(bits, F.lit(HASH_BITS)))).cast("long")
    hashed = F.shiftrightunsigned("_text", 64 - HASH_BITS)
    return texts.join(places, "_place").withColumn("_cell", hashed - hashed % width).drop("_all")


def _node_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """One row a node; up to a million of them, some 40 MB, go to every task."""
    table = spark.createDataFrame(rows, schema)
    return F.broadcast(table) if len(rows) <= BROADCAST_NODES else table


def _digits() -> list[Column]:
    """What cells of a node are sorted by: the dimension's value, then both halves of the hash."""
    value = F.shiftright("_place", DIGIT_BITS * 2)
    for i in (1, 2):
        value = F.when(F.col("dim") == i, F.shiftright("_place", DIGIT_BITS * (2 - i))).otherwise(value)
    return [c.bitwiseAND(F.lit(TOP)).cast("int") for c in (value, F.shiftright("_cell", DIGIT_BITS), F.col("_cell"))]


def _cuts(cells: DataFrame) -> list[tuple[int, int, int, int, int]]:
    """(node, dimension, three digits of the cut) of every node: one row a shard, worked out in four passes.

    A pass sums bytes per node and digit, so no node has over 65,536 sums.
    """
    values = [F.shiftright("_place", DIGIT_BITS * (DIMENSIONS - 1 - i)).bitwiseAND(F.lit(TOP)) for i in range(DIMENSIONS)]
    widest = F.array_max(F.array(*(F.struct((F.max(v) - F.min(v)).alias("width"), F.lit(-i).alias("i")) for i, v in enumerate(values))))
    nodes = cells.groupBy("_node").agg((-widest["i"]).alias("dim"), (F.sum("_size") / 2).alias("half")).collect()
    cuts = [(r["_node"], r["dim"], float(r["half"])) for r in nodes]
    schema = "_node int, dim int, need double"
    digits = _digits()
    for place in range(3):
        rows = cells.join(_node_table(cells.sparkSession, cuts, schema), "_node")
        for i in range(place):
            rows = rows.where(digits[i] == F.col(f"cut{i}"))
        sums = rows.groupBy("_node", digits[place].alias("digit")).agg(F.sum("_size").alias("bytes"), F.first("need").alias("need"))
        upto = Window.partitionBy("_node").orderBy("digit")
        sums = sums.withColumn("upto", F.sum("bytes").over(upto)).where("upto >= need")
        first = F.min(F.struct("digit", "bytes", (F.col("need") - F.col("upto") + F.col("bytes")).alias("need"))).alias("cut")
        found = {r["_node"]: r["cut"] for r in sums.groupBy("_node").agg(first).collect()}
        cuts = [(*cut[:2], float(found[cut[0]]["need"]), *cut[3:], found[cut[0]]["digit"]) for cut in cuts]
        schema += f", cut{place} int"
    # The texts at the cut itself go to the side that is then nearer to half.
    return [(node, dim, *digits, last - (2 * need < found[node]["bytes"])) for node, dim, need, *digits, last in cuts]


def _descend(cells: DataFrame, cuts: list[tuple[int, int, int, int, int]]) -> DataFrame:
    """Move every cell from its node to the child on its side of the cut."""
    known = _node_table(cells.sparkSession, cuts, "_node int, dim int, cut0 int, cut1 int, cut2 int")
    after = F.struct(*_digits()) > F.struct("cut0", "cut1", "cut2")
    return cells.join(known, "_node").select("_place", "_cell", "_size", (F.col("_node") * 2 + after.cast("int")).alias("_node"))


def kd_shards(docs: DataFrame, target_bytes: int) -> DataFrame:
    """``docs`` with ``shard``: leaves of about ``target_bytes``, numbered from 0 along the tree.

    The number of shards is the power of two at which they hold the target or
    less, give or take the copies of one text: equal texts share a shard, and
    where they hold more than the target, another shard may stay empty. Null
    texts equal empty ones and count one byte a row, null metadata equals empty
    names, and an empty table stays empty. A ``shard`` column that ``docs`` has
    is replaced.
    """
    rows = set_aside(docs, ["text", "lang", "source"]).withColumn("_text", F.xxhash64(F.coalesce("text", F.lit(""))))
    texts = rows.groupBy("_text").agg(F.min(document_place()).alias("_place"), F.sum(text_bytes()).alias("_size"))
    texts = stage_table(summarise(stage_table(texts, "shard-texts"), target_bytes), "shard-cells")
    cells = texts.groupBy("_place", "_cell").agg(F.sum("_size").alias("_size")).withColumn("_node", F.lit(0))
    total = texts.agg(F.sum("_size")).first()[0] or 0
    for level in range(math.ceil(math.log2(max(1.0, total / target_bytes)))):
        cells = stage_table(cells, f"shard-level-{level}")
        cells = _descend(cells, _cuts(cells))
    # Stored, so that the planner knows its size when it joins the documents.
    placed = stage_table(texts.join(cells, ["_place", "_cell"]).select("_text", F.col("_node").alias("_shard")), "shard-places")
    return rows.join(placed, "_text").select(*restored([c for c in docs.columns if c != "shard"]), F.col("_shard").alias("shard"))
