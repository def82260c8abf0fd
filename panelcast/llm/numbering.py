"""Running positions inside groups that may hold any share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_TASK = 100_000


def set_aside(df: DataFrame, used: list[str]) -> DataFrame:
    """The ``used`` columns, and all columns under names that can't clash with those an operator adds."""
    return df.select(*used, *(F.col(c).alias(f"own_{c}") for c in df.columns))


def restored(columns: list[str]) -> list[Column]:
    """The columns that ``set_aside`` renamed, under their own names."""
    return [F.col(f"own_{c}").alias(c) for c in columns]


def running_start(df: DataFrame, groups: list[str], order: list[str], weight: Column | None = None, name: str = "start") -> DataFrame:
    """Add ``name``: the total weight of the rows before each row in its group (without a weight: its number from 0).

    Rows are dealt into buckets by a hash of the ``order`` columns and sorted
    inside a bucket only; totals of the buckets before it give a bucket's
    offset. So the order is fixed but looks random, and no group has to fit
    in one task. Group columns must not be null. Rows with equal ``order``
    values follow each other in any order.
    """
    weight = F.lit(1) if weight is None else weight
    df = df.withColumn("_weight", weight.cast("long"))
    buckets = max(1, -(-df.count() // ROWS_PER_TASK))
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    totals = df.groupBy(*groups, "_bucket").agg(F.sum("_weight").alias("_total"))
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "_bucket", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    before = Window.partitionBy(*groups, "_bucket").orderBy(F.xxhash64(F.lit(1), *order), *order).rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum("_weight").over(before), F.lit(0))
    placed = df.join(offsets, [*groups, "_bucket"]).withColumn(name, F.col("_offset") + within)
    return placed.drop("_weight", "_bucket", "_offset")
