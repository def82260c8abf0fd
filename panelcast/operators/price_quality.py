"""Price histories that would spoil indicators and windows: impossible bars, gaps, frozen prices and jumps.

Every series is read in blocks. A stretch of equal prices may run on through
many of them, so a block reports where the price first and last changed in it,
and stretches over block edges follow from these few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators import series as S
from panelcast.operators.indicators import ORDER


def price_quality(panel: DataFrame, block_rows: int = S.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per ticker: rows, incomplete and impossible bars, longest gap in days, longest run of equal closes, largest jump.

    A jump is the change of the close relative to the one before it; from a close of 0 there is none.
    """
    keys, own = ["ticker"], S.block_window(["ticker"])
    d = S.with_blocks(S.number_rows(panel, keys, ORDER, "Date"), block_rows=block_rows, halo_rows=1)
    d = S.drop_halo(d.withColumns({"_close": F.lag("Close").over(own), "_date": F.lag("Date").over(own), "_in": F.col(S.BLOCK)}))
    starts = F.when(F.col("_close").isNull() | (F.col("_close") != F.col("Close")), F.col(S.RN))
    d = d.withColumn("_start", starts)
    earlier = Window.partitionBy("ticker", "_in").orderBy(S.RN).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_run", F.col("_start") - F.last("_start", ignorenulls=True).over(earlier))
    outside = lambda c: (F.col(c) < F.col("Low")) | (F.col(c) > F.col("High"))
    impossible = (F.col("Low") > F.col("High")) | outside("Open") | outside("Close")
    jump = F.when(F.col("_close") != 0, F.abs(F.col("Close") / F.when(F.col("_close") != 0, F.col("_close")) - 1))
    blocks = d.groupBy("ticker", "_in").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("Open").isNull() | F.col("High").isNull() | F.col("Low").isNull()).alias("incomplete"),
        F.count_if(impossible).alias("impossible"),
        F.max(F.datediff("Date", "_date")).alias("gap"),
        F.max("_run").alias("run"), F.min("_start").alias("first"), F.max("_start").alias("last"), F.max(S.N).alias("n"),
        F.max(F.when(jump.isNotNull(), F.struct(jump.alias("size"), (-F.col(S.RN)).alias("place"), "Date"))).alias("jump"),
    )
    later = Window.partitionBy("ticker").orderBy("_in").rowsBetween(1, Window.unboundedFollowing)
    ends = F.coalesce(F.first("first", ignorenulls=True).over(later), F.col("n") + 1)
    found = blocks.withColumn("run", F.greatest("run", ends - F.col("last"))).groupBy("ticker").agg(
        *(F.sum(c).alias(c) for c in ("rows", "incomplete", "impossible")),
        F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap"), F.max("run").alias("longest_flat"), F.max("jump").alias("jump"),
    )
    return found.select("ticker", "rows", "incomplete", "impossible", "longest_gap", "longest_flat", F.col("jump.size").alias("largest_jump"), F.col("jump.Date").alias("jump_date"))
