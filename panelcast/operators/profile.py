"""Profiles of the price panel: sizes, per-ticker facts, duplicates and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.ranking import numbered
from panelcast.functions.sizing import broadcast_checked

PANEL_ORDER = ["ticker", "Date", "file_path", "line_no"]


def coverage_years(first, last):
    """Whole days between two times, rounded down, divided by 365."""
    return F.timestamp_diff("DAY", F.to_timestamp(first), F.to_timestamp(last)) / 365.0


def panel_profile(panel: DataFrame, accepted_files: int) -> DataFrame:
    """One row: panel rows, distinct tickers, date range and the number of accepted files."""
    return panel.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("ticker").alias("tickers"),
        F.min("Date").alias("date_min"),
        F.max("Date").alias("date_max"),
    ).withColumn("files", F.lit(accepted_files).cast("bigint"))


def ticker_row_counts(panel: DataFrame) -> DataFrame:
    """Rows per ticker, ranked by rows descending then ticker."""
    counts = panel.groupBy("ticker").agg(F.count(F.lit(1)).alias("rows"))
    return numbered(counts, [F.desc("rows"), "ticker"], "rank").select("rank", "ticker", "rows")


def top_tickers_by_rows(panel: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tickers with the most rows (a top-k report)."""
    counts = panel.groupBy("ticker").agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.desc("rows"), "ticker").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("rows"), "ticker"))
    return top.select(rank.cast("int").alias("rank"), "ticker", "rows")


def ticker_profile(panel: DataFrame) -> DataFrame:
    """Per ticker: first and last Date, rows, mean close and coverage years."""
    return panel.groupBy("ticker").agg(
        F.min("Date").alias("date_min"),
        F.max("Date").alias("date_max"),
        F.count(F.lit(1)).alias("rows"),
        F.avg("Close").alias("avg_price"),
    ).withColumn("years", coverage_years(F.col("date_min"), F.col("date_max")))


def ticker_price_stats(panel: DataFrame) -> DataFrame:
    """Mean, min, max and count of close per ticker, ranked by mean descending."""
    stats = panel.groupBy("ticker").agg(
        F.avg("Close").alias("mean"),
        F.min("Close").alias("min"),
        F.max("Close").alias("max"),
        F.count(F.lit(1)).alias("count"),
    )
    return numbered(stats, [F.desc("mean"), "ticker"], "rank").select("rank", "ticker", "mean", "min", "max", "count")


def first_tickers(panel: DataFrame, head: int = 5) -> DataFrame:
    """Distinct tickers in code-point order, numbered, with the first ``head`` flagged."""
    distinct = panel.select("ticker").distinct()
    return numbered(distinct, ["ticker"], "pos").select("pos", "ticker").withColumn("head", F.col("pos") <= head)


def panel_preview(panel: DataFrame, rows: int = 5) -> DataFrame:
    """The first ``rows`` panel rows by ticker, Date, file and line, numbered."""
    top = panel.orderBy(*PANEL_ORDER).limit(rows)
    pos = F.row_number().over(Window.orderBy(*PANEL_ORDER))
    return top.select(pos.cast("int").alias("pos"), "Date", "Open", "High", "Low", "Close", "Volume", "ticker")


def duplicate_bars(panel: DataFrame) -> DataFrame:
    """(ticker, Date) pairs with more than one row: copies, source files, equal values.

    One aggregation: the distinct-value count of the OHLC struct (nulls kept
    as values) decides whether all copies agree.
    """
    ohlc = F.struct("Open", "High", "Low", "Close")
    return (
        panel.groupBy("ticker", "Date")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.array_sort(F.collect_set("file_path")).alias("files"),
            F.min(ohlc).alias("_lo"),
            F.max(ohlc).alias("_hi"),
        )
        .filter(F.col("copies") > 1)
        .select("ticker", "Date", "copies", "files", F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_values"))
    )


def ticker_file_collisions(panel: DataFrame) -> DataFrame:
    """Tickers assembled from two or more files (names differing only in case).

    overlap_dates counts distinct Dates present in more than one of the files.
    """
    per_date = panel.groupBy("ticker", "Date").agg(F.countDistinct("file_path").alias("_nf"))
    overlaps = per_date.groupBy("ticker").agg(F.count_if(F.col("_nf") > 1).alias("overlap_dates"))
    per_ticker = panel.groupBy("ticker").agg(
        F.array_sort(F.collect_set("file_path")).alias("files"),
        F.count(F.lit(1)).alias("rows"),
    ).filter(F.size("files") > 1)
    return per_ticker.join(overlaps, "ticker", "left").select(
        "ticker", "files", "rows", F.coalesce("overlap_dates", F.lit(0)).cast("bigint").alias("overlap_dates")
    )


def equal_width_histogram(values: DataFrame, value: str, keys: list[str], bins: int = 100) -> DataFrame:
    """Counts of ``value`` in ``bins`` equal-width bins per group of ``keys``.

    Bounds are the group's min and max (widened by 0.5 each side when equal);
    bin b covers [lo + (b-1)w, lo + bw), the last bin also holds the maximum.
    Every bin of every group is returned, empty bins with count 0: the bin
    grid is generated from the small per-group bounds table and the counts
    are joined to it on (keys, bin).
    """
    v = values.filter(F.col(value).isNotNull())
    if not keys:
        return _global_histogram(v, value, bins)
    bounds = v.groupBy(*keys).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    bounds = bounds.select(
        *keys,
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_lo"),
        F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    joined = v.join(broadcast_checked(bounds), keys)
    binned = joined.select(
        *keys,
        F.least(F.floor((F.col(value) - F.col("_lo")) / F.col("_w")) + 1, F.lit(bins)).cast("int").alias("bin"),
    )
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select(*keys, "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, [*keys, "bin"], "left").select(
        *keys,
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_lo"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def _global_histogram(v: DataFrame, value: str, bins: int) -> DataFrame:
    """Histogram of one whole column: the two bounds are a scalar aggregate used as literals."""
    lo, hi = v.agg(F.min(value), F.max(value)).first()
    if lo is None:
        return v.sparkSession.createDataFrame([], "bin int, bin_lo double, bin_hi double, count bigint")
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    binned = v.select(F.least(F.floor((F.col(value) - F.lit(lo)) / F.lit(w)) + 1, F.lit(bins)).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = v.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("bin_lo"),
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def close_histogram(panel: DataFrame, bins: int = 100) -> DataFrame:
    """Distribution of all panel closes in equal-width bins."""
    return equal_width_histogram(panel.select("Close"), "Close", [], bins)
