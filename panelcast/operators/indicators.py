"""Technical indicators of close prices, per series, as Spark window plans.

Definitions (rows numbered 1..n within a series in series order):

* ``SMA_20`` / ``SMA_50``: mean close of the last 20 / 50 rows, null before row 20 / 50.
* ``EMA_12``: recurrence with a = 2/13 seeded by the first close, null before row 12.
* ``RSI_14``: Wilder RSI; up/down moves smoothed with a = 1/14 from row 1
  (first move 0), null before row 14, 100 when the smoothed down move is 0.
* ``MACD``: EMA(12) - EMA(26) from row 26; ``MACD_signal``: a = 2/10
  recurrence over MACD seeded at row 26, null before row 34.
* ``BB_high`` / ``BB_low``: 20-row mean plus / minus two population standard deviations.
* ``change``: close minus the previous close.
* ``lag_d``: causal dilated weighted lags ``w0*c_r + w1*c_(r-d) + w2*c_(r-2d)``.

All are computed in one block layout (see ``series``), so a hot ticker is
spread over many tasks like any other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.sizing import broadcast_checked
from panelcast.operators import series as S
from panelcast.sources.stored import stage_table

ORDER = ["Date", "file_path", "line_no"]
# Indicator names a run may list, and the feature columns each one adds, in feature order.
INDICATOR_COLUMNS = {
    "SMA_20": ["SMA_20"],
    "SMA_50": ["SMA_50"],
    "EMA_12": ["EMA_12"],
    "RSI_14": ["RSI_14"],
    "MACD": ["MACD", "MACD_signal"],
    "BB": ["BB_high", "BB_low"],
}
ALL_INDICATOR_COLUMNS = [c for cols in INDICATOR_COLUMNS.values() for c in cols]
PRICE_FEATURES = ["Open", "High", "Low", "Close"]


def dilated_lags(weights: Sequence[float] = (0.5, 0.3, 0.2), dilations: Sequence[int] = (1, 2, 4, 8)):
    """Builder of causal dilated lag columns ``lag_d`` for the given kernel weights."""
    w0, w1, w2 = weights

    def build(d: DataFrame, keys: Sequence[str]) -> DataFrame:
        cols = []
        for dil in dilations:
            c1 = F.coalesce(S.lag_in_series("Close", keys, dil), F.lit(0.0))
            c2 = F.coalesce(S.lag_in_series("Close", keys, 2 * dil), F.lit(0.0))
            cols.append((w0 * F.col("Close") + w1 * c1 + w2 * c2).alias(f"lag_{dil}"))
        return d.select("*", *cols)

    build.halo = 2 * max(dilations)
    return build


# Indicator names add_indicators accepts; "change" is the first difference of close.
NAMES = ["SMA_20", "SMA_50", "EMA_12", "RSI_14", "MACD", "BB", "change"]


STRETCH = 5  # rows whose mean and variance are put together to those of 20 and 50 rows


def _stretches(names: Sequence[str], keys: Sequence[str]) -> dict:
    """The previous close, and the mean and variance of the last ``STRETCH`` closes, from plain windows over the block order."""
    cols = {}
    if {"SMA_20", "SMA_50", "BB"} & set(names):
        cols["_mean"] = S.rolling(F.avg("Close"), keys, STRETCH)
    if "BB" in names:
        cols["_var"] = S.rolling(F.var_pop("Close"), keys, STRETCH)
    if "RSI_14" in names or "change" in names:
        cols["_prev"] = S.lag_in_series("Close", keys, 1)
    return cols


def _earlier_stretches(names: Sequence[str], keys: Sequence[str]) -> dict:
    """The same of the stretches before the last one, as far back as the rolling columns reach."""
    reach = {"_mean": 50 if "SMA_50" in names else 20 if {"SMA_20", "BB"} & set(names) else 0, "_var": 20 if "BB" in names else 0}
    return {f"{c}_{k}": S.lag_in_series(c, keys, k) for c, rows in reach.items() for k in range(STRETCH, rows, STRETCH)}


def _rolling_columns(names: Sequence[str]) -> dict:
    """Rolling means and bands from the stretches that make up their rows.

    A frame of 50 rows would visit every row 50 times; its stretches are ten values.
    """

    def mean(values: Sequence[Column]) -> Column:
        return reduce(Column.__add__, values) / len(values)

    def stretches(c: str, rows: int) -> list[Column]:
        return [F.col(c), *(F.col(f"{c}_{k}") for k in range(STRETCH, rows, STRETCH))]

    rn, cols = F.col(S.RN), {}
    if "SMA_20" in names:
        cols["SMA_20"] = F.when(rn >= 20, mean(stretches("_mean", 20)))
    if "SMA_50" in names:
        cols["SMA_50"] = F.when(rn >= 50, mean(stretches("_mean", 50)))
    if "BB" in names:
        m = mean(stretches("_mean", 20))
        # Variance within the stretches and between them; both are exactly 0 where the price stands still.
        sd = F.sqrt(mean(stretches("_var", 20)) + _spread(stretches("_mean", 20)))
        cols["BB_high"] = F.when(rn >= 20, m + 2 * sd)
        cols["BB_low"] = F.when(rn >= 20, m - 2 * sd)
    return cols


def _spread(values: Sequence[Column]) -> Column:
    """The population variance of a few columns, from the differences of all pairs."""
    pairs = [(a - b) * (a - b) for i, a in enumerate(values) for b in values[:i]]
    return reduce(Column.__add__, pairs) / len(values) ** 2


WILDER = [("_U", "_up", 1.0 / 14.0, 1, 1), ("_D", "_down", 1.0 / 14.0, 1, 1)]


def _moves() -> dict:
    """Up and down moves of the close from ``_prev``; 0 in the first row of a series."""
    move = F.when(F.col(S.RN) > 1, F.col("Close") - F.col("_prev")).otherwise(F.lit(0.0))
    return {"_up": F.greatest(move, F.lit(0.0)), "_down": F.greatest(-move, F.lit(0.0))}


def _rsi():
    """The index from both averages, and the same only in a block's own rows that hold a move."""
    rsi = F.when(F.col("_D") == 0, F.lit(100.0)).otherwise(100.0 - 100.0 / (1.0 + F.col("_U") / F.col("_D")))
    return rsi, F.when(~F.col(S.HALO) & ((F.col("_up") > 0) | (F.col("_down") > 0)), rsi)


def _rsi_before_blocks(blocked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each block of a series of several blocks, the index at the last move before it as ``_carried``."""
    d = blocked.where(F.col(S.BLOCK).isNotNull())
    d = d.withColumn("_prev", S.lag_in_series("Close", keys, 1)).withColumns(_moves())
    d = S.add_recurrences(d, keys, WILDER).withColumn("_moved", _rsi()[1])
    ends = d.groupBy(*keys, S.BLOCK).agg(F.max_by("_moved", F.when(F.col("_moved").isNotNull(), F.col(S.RN))).alias("_end"))
    earlier = Window.partitionBy(*keys).orderBy(S.BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    return ends.select(*keys, S.BLOCK, F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))


def _halo_for(names: Sequence[str], extra: Sequence[Callable] = ()) -> int:
    need = 50
    if any(n in names for n in ("EMA_12", "RSI_14", "MACD")):
        need = max(need, S.ema_halo(1.0 / 14.0), S.ema_halo(2.0 / 27.0) + S.ema_halo(0.2))
    for b in extra:
        need = max(need, getattr(b, "halo", 0))
    return max(need, S.DEFAULT_HALO_ROWS)


def add_indicators(
    df: DataFrame,
    keys: Sequence[str],
    names: Sequence[str] = tuple(NAMES),
    extra: Sequence[Callable[[DataFrame, Sequence[str]], DataFrame]] = (),
    order: Sequence[str] = ORDER,
    time_col: str = "Date",
    block_rows: int = S.DEFAULT_BLOCK_ROWS,
    keep_position: bool = False,
) -> DataFrame:
    """Add the named indicator columns per series of ``keys`` ordered by ``order``.

    ``extra`` holds further builders (such as ``dilated_lags()``) run in the
    same block layout. With ``keep_position`` the series position ``_rn`` and
    the block ``_block`` (null where a series has but one) stay on the result.
    ``df`` is read twice or more, so what is costly to compute should be stored.

    Window expressions are added level by level, each level in one
    projection, so that all windows of a level share one window operator:
    plain windows over the block order (means and variances of a few rows,
    the previous close), those of the rows before, which rolling means and
    deviations are put together from, then every first-level recurrence (the
    12- and 26-row averages of close, Wilder's up and down moves), then the
    MACD signal, which recurs over the MACD line.
    """
    unknown = [n for n in names if n not in NAMES]
    if unknown:
        raise ValueError(f"unknown indicator names: {unknown}")
    keys = list(keys)
    rn = F.col(S.RN)
    halo = _halo_for(names, extra)
    block_rows = max(block_rows, halo)
    blocked, several = S.in_blocks(df, keys, order, time_col, block_rows=block_rows, halo_rows=halo)
    d = blocked
    for level in (_stretches(names, keys), _earlier_stretches(names, keys)):
        if level:
            d = d.select("*", *[c.alias(n) for n, c in level.items()])
    parts = [c for c in d.columns if c.startswith(("_mean", "_var"))]
    d = d.withColumns(_rolling_columns(names)).drop(*parts)
    for b in extra:
        d = b(d, keys)
    specs = []
    if "EMA_12" in names or "MACD" in names:
        specs.append(("_E12", "Close", 2.0 / 13.0, 1, 1))
    if "MACD" in names:
        specs.append(("_E26", "Close", 2.0 / 27.0, 1, 1))
    if "RSI_14" in names:
        d = d.withColumns(_moves())
        specs += WILDER
    if specs:
        d = S.add_recurrences(d, keys, specs)
    if "EMA_12" in names:
        d = d.withColumn("EMA_12", F.when(rn >= 12, F.col("_E12")))
    if "RSI_14" in names:
        # Rows without a move shrink both averages alike, which leaves the index where it was. Holding it there
        # keeps it right when a long flat stretch has made both averages vanish, also from one block to the next.
        rsi, moved = _rsi()
        held = F.last(moved, ignorenulls=True).over(S.block_window(keys).rowsBetween(Window.unboundedPreceding, 0))
        d = d.withColumn("_held", held)
        if several:
            carried = stage_table(_rsi_before_blocks(blocked, keys), "index-before-blocks")
            d = d.join(broadcast_checked(carried), [*keys, S.BLOCK], "left")
        else:
            d = d.withColumn("_carried", F.lit(None).cast("double"))
        d = d.withColumn("RSI_14", F.when(rn >= 14, F.coalesce("_held", "_carried", rsi)))
    if "MACD" in names:
        d = d.withColumn("MACD", F.when(rn >= 26, F.col("_E12") - F.col("_E26")))
        d = S.add_recurrences(d, keys, [("MACD_signal", "MACD", 0.2, 26, 9)])
    if "change" in names:
        d = d.withColumn("change", F.col("Close") - F.col("_prev"))
    d = d.drop("_prev", "_up", "_down", "_held", "_carried", "_U", "_D", "_E12", "_E26")
    if keep_position:
        return d.filter(~F.col(S.HALO)).drop(S.HALO, "_pstart", S.SB)
    return S.drop_halo(d).drop(S.RN)
