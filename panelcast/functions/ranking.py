"""Row numbers over a whole table without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.sources.stored import stage_table


def numbered(df: DataFrame, order: list[Column | str], name: str) -> DataFrame:
    """Add ``name``: each row's position from 1 in ``order``.

    Rows are dealt into ranges of the order and numbered inside each; a table
    of one row per range gives the number of rows before it.
    """
    ranges = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    ranges = stage_table(ranges, "ranges")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.groupBy("_range").agg(F.count("*").alias("_rows"))
    before = before.select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.join(F.broadcast(before), "_range").withColumn(name, (F.col("_before") + inside).cast("int")).drop("_range", "_before")
