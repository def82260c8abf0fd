"""Configured runs: ticker selection, date splits and per-split facts.

A run names its tickers (``selected_tickers``; null or empty means all), two
midnight bounds ``train_end`` and ``val_end``, the indicators it uses and its
window shape. Every panel row is tagged, per run that selects its ticker,
with the split its Date falls in:

* train: Date <= train_end
* val:   train_end < Date <= val_end
* test:  Date > val_end

The comparison is on timestamps, so a time after midnight on train_end is val.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.parsing import normalize_ticker
from panelcast.functions.sizing import broadcast_checked

SPLITS = ["train", "val", "test"]
SPLIT_COLUMNS = ["run_id", "split", "ticker", "Date", "Open", "High", "Low", "Close", "Volume", "file_path", "line_no"]


def run_tickers(run_config: DataFrame) -> DataFrame:
    """(run_id, ticker) for runs that list tickers: names trimmed, upper-cased, once each."""
    return (
        run_config.select("run_id", F.explode("selected_tickers").alias("_t"))
        .select("run_id", normalize_ticker(F.col("_t")).alias("ticker"))
        .filter(F.col("ticker").isNotNull())
        .distinct()
    )


def all_ticker_runs(run_config: DataFrame) -> list[int]:
    """Ids of runs whose ticker list is null or empty (they take every ticker)."""
    rows = run_config.filter(F.coalesce(F.size("selected_tickers"), F.lit(0)) <= 0).select("run_id").collect()
    return sorted(r.run_id for r in rows)


def split_of(date, train_end, val_end):
    """The split name of a Date under a run's two bounds."""
    return F.when(date <= train_end, F.lit("train")).when(date <= val_end, F.lit("val")).otherwise(F.lit("test"))


def materialize_splits(panel: DataFrame, run_config: DataFrame, split: Callable[[Column, Column, Column], Column] = split_of) -> DataFrame:
    """Panel rows tagged with run and split, for every run selecting the row's ticker.

    ``split`` names the split from a row's Date and the run's two bounds; it may also give several.

    One pass over the panel: each row meets, by a join on ticker with a
    settings-sized table shipped to every task, the ids of the runs listing
    its ticker; the ids of runs taking all tickers are added as a literal
    list, and the row is repeated once per id. No join on the (possibly hot)
    ticker key shuffles the panel.
    """
    every = all_ticker_runs(run_config)
    listed = broadcast_checked(
        run_tickers(run_config).groupBy("ticker").agg(F.collect_set("run_id").alias("_listed"))
    )
    bounds = broadcast_checked(run_config.select("run_id", "train_end", "val_end"))
    every_ids = F.array(*[F.lit(i).cast("bigint") for i in every]) if every else F.array().cast("array<bigint>")
    ids = F.array_union(every_ids, F.coalesce(F.col("_listed"), F.array().cast("array<bigint>")))
    tagged = panel.join(listed, "ticker", "left").withColumn("run_id", F.explode(ids)).drop("_listed")
    tagged = tagged.join(bounds, "run_id")
    return tagged.select(
        F.col("run_id").cast("bigint").alias("run_id"),
        split(F.col("Date"), F.col("train_end"), F.col("val_end")).alias("split"),
        "ticker", "Date", "Open", "High", "Low", "Close", "Volume", "file_path", "line_no",
    )


def split_fingerprints(run_config: DataFrame) -> DataFrame:
    """(run_id, fingerprint, first_run_id): runs whose tickers and bounds give the same splits share a fingerprint.

    Case, white space around names, order and repeats make no difference. A list of
    nothing but blank names selects no ticker, an empty one all.
    """
    names = F.array_sort(F.array_distinct(F.transform(F.coalesce("selected_tickers", F.array().cast("array<string>")), lambda t: F.coalesce(F.upper(F.trim(t)), F.lit("")))))
    settings = F.to_json(F.struct(names.alias("tickers"), F.unix_micros("train_end").alias("train_end"), F.unix_micros("val_end").alias("val_end")))
    runs = run_config.select("run_id", F.sha2(settings, 256).alias("fingerprint"))
    return runs.withColumn("first_run_id", F.min("run_id").over(Window.partitionBy("fingerprint")))


def split_row_counts(splits: DataFrame, run_config: DataFrame) -> DataFrame:
    """Rows and tickers per run and split (all three splits), with the run's total."""
    counts = splits.groupBy("run_id", "split").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("ticker").alias("tickers")
    )
    grid = run_config.select("run_id", F.explode(F.array(*[F.lit(s) for s in SPLITS])).alias("split"))
    out = grid.join(counts, ["run_id", "split"], "left").select(
        "run_id",
        "split",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("tickers", F.lit(0)).cast("bigint").alias("tickers"),
    )
    return out.withColumn("total", F.sum("rows").over(Window.partitionBy("run_id")).cast("bigint"))


def split_presence(splits: DataFrame, min_rows: int = 30) -> DataFrame:
    """Per run and ticker: rows in each split and whether all three reach ``min_rows``."""
    agg = splits.groupBy("run_id", "ticker").agg(
        *[F.count_if(F.col("split") == s).alias(f"{s}_rows") for s in SPLITS]
    )
    return agg.withColumn(
        "in_all", (F.col("train_rows") >= min_rows) & (F.col("val_rows") >= min_rows) & (F.col("test_rows") >= min_rows)
    )


def approx_distinct_tickers(panel: DataFrame, splits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct tickers per run and split, plus one whole-panel row."""
    per = splits.groupBy("run_id", "split").agg(F.approx_count_distinct("ticker", rsd).alias("tickers_approx"))
    whole = panel.agg(F.approx_count_distinct("ticker", rsd).alias("tickers_approx")).select(
        F.lit(None).cast("bigint").alias("run_id"), F.lit(None).cast("string").alias("split"), "tickers_approx"
    )
    return per.unionByName(whole)


def test_price_classes(splits: DataFrame) -> DataFrame:
    """Close statistics per run and ticker over the test split, classed by mean price."""
    stats = splits.filter(F.col("split") == "test").groupBy("run_id", "ticker").agg(
        F.avg("Close").alias("mean"),
        F.min("Close").alias("min"),
        F.max("Close").alias("max"),
        F.count(F.lit(1)).alias("count"),
    )
    cls = F.when(F.col("mean") > 500, "expensive").when(F.col("mean") < 80, "cheap").otherwise("good")
    return stats.withColumn("price_class", cls)
