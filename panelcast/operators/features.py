"""Per-run feature panels: the run's indicators per run, split and ticker, warm-up dropped.

Every series restarts at a split boundary (the key is run, split, ticker),
so each split loses its own warm-up rows. Indicators are computed on all rows
first; afterwards every row with a null in Open, High, Low, Close or any of
the run's listed indicator columns is dropped. Columns of indicators a run
does not list stay null and are ignored by the drop.

The rows keep their place in the blocks that the indicators were computed in.
So whoever needs their order in the series gets it without sorting them again,
and what is computed by series can go on in the same tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.sizing import broadcast_checked
from panelcast.operators import series as S
from panelcast.operators.indicators import ALL_INDICATOR_COLUMNS, INDICATOR_COLUMNS, PRICE_FEATURES, add_indicators
from panelcast.operators.runs import all_ticker_runs, materialize_splits, run_tickers, split_of

SERIES_KEYS = ["run_id", "split", "ticker"]
FEATURE_COLUMNS = [
    "run_id", "split", "ticker", "Date", "Open", "High", "Low", "Close", *ALL_INDICATOR_COLUMNS, "file_path", "line_no",
]
# A row's place among the rows of its series in the same block, their number, and the block, which is null where a series
# has but one. Blocks are spread over tasks by schedule, split, ticker and block.
PLACE_COLUMNS = ["_place", "_placed", "_sched", S.BLOCK]


def run_indicator_names(run_config: DataFrame) -> list[str]:
    """The indicator names listed by any run (what has to be computed at all)."""
    rows = run_config.select(F.explode("indicators").alias("i")).distinct().collect()
    listed = {r.i for r in rows}
    return [n for n in INDICATOR_COLUMNS if n in listed]


def feature_columns_expr(indicators: Column) -> Column:
    """A run's feature names in order: the four prices, then its listed indicators' columns."""
    parts = [F.array(*[F.lit(c) for c in PRICE_FEATURES])]
    for name, cols in INDICATOR_COLUMNS.items():
        parts.append(F.when(F.array_contains(indicators, name), F.array(*[F.lit(c) for c in cols])).otherwise(F.array().cast("array<string>")))
    return F.concat(*parts)


def _schedules(run_config: DataFrame):
    """Group runs by their split bounds: runs sharing both bounds share every series.

    Returns a settings-sized table of schedules in the run_config layout
    (schedule id as run_id; tickers = union of its runs' lists, or all when
    one of its runs takes all) and the (schedule, run) pairs.
    """
    spark = run_config.sparkSession
    rows = run_config.select("run_id", "train_end", "val_end", "selected_tickers").orderBy("run_id").collect()
    groups: dict = {}
    for r in rows:
        groups.setdefault((r.train_end, r.val_end), []).append(r)
    sched, members = [], []
    for sid, ((train_end, val_end), rs) in enumerate(sorted(groups.items(), key=lambda kv: kv[1][0].run_id)):
        takes_all = any(not r.selected_tickers for r in rs)
        names = [] if takes_all else sorted({t for r in rs for t in r.selected_tickers if t is not None})
        sched.append((sid, train_end, val_end, names))
        members += [(sid, r.run_id) for r in rs]
    sched_df = spark.createDataFrame(sched, "run_id bigint, train_end timestamp, val_end timestamp, selected_tickers array<string>")
    member_df = spark.createDataFrame(members, "_sched bigint, run_id bigint")
    return sched_df, member_df


def build_features(
    panel: DataFrame,
    run_config: DataFrame,
    split: Callable[[Column, Column, Column], Column] = split_of,
    block_rows: int = S.DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Indicator-extended, warm-up-trimmed rows of every run's split table.

    Equal to computing the indicators on each run's split rows (series keyed
    by run, split and ticker), but every distinct series is computed once:
    series are keyed by split schedule (the pair of bounds), and the rows are
    then handed to each run of the schedule that selects their ticker.

    ``panel`` is read several times. ``split`` cuts the series as in ``materialize_splits``.
    The result has ``FEATURE_COLUMNS`` and ``PLACE_COLUMNS``; ``with_positions`` turns the latter into positions.
    """
    names = run_indicator_names(run_config)
    sched, members = _schedules(run_config)
    series = materialize_splits(panel, sched, split)
    d = add_indicators(series, SERIES_KEYS, names=names, block_rows=block_rows, keep_position=True).withColumnRenamed("run_id", "_sched")
    # What a run lists is looked up once a run, not in every row.
    listed = {name: f"_with_{name}" for name in INDICATOR_COLUMNS}
    lists = run_config.select("run_id", *(F.array_contains("indicators", name).alias(flag) for name, flag in listed.items()))
    d = d.join(broadcast_checked(members.join(lists, "run_id")), "_sched")
    d = keep_selected(d, run_config)
    complete = reduce(Column.__and__, (F.col(c).isNotNull() for c in PRICE_FEATURES))
    columns = {}
    for name, cols in INDICATOR_COLUMNS.items():
        for c in cols:
            src = F.col(c) if name in names else F.lit(None).cast("double")
            columns[c] = F.when(F.col(listed[name]), src).cast("double")
            complete &= ~F.col(listed[name]) | src.isNotNull()
    d = d.filter(complete).withColumns(columns)
    # The rows of a block are in one task already, which these windows keep to.
    block = Window.partitionBy("_sched", *SERIES_KEYS, S.BLOCK)
    d = d.withColumns({
        "_place": F.row_number().over(block.orderBy(S.RN)),
        "_placed": F.count(F.lit(1)).over(block.orderBy(S.RN).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
    })
    return d.select(*FEATURE_COLUMNS, *PLACE_COLUMNS)


def with_positions(features: DataFrame) -> DataFrame:
    """Feature rows with their position ``_rn`` in the series and its length ``_n`` in place of ``PLACE_COLUMNS``.

    Only series of several blocks need more than a row's own columns: the
    number of rows before each block, which are few enough for every task.
    """
    blocks = features.where(F.col(S.BLOCK).isNotNull()).groupBy(*SERIES_KEYS, S.BLOCK).agg(F.max("_placed").alias("_size"))
    series = Window.partitionBy(*SERIES_KEYS)
    before = F.sum("_size").over(series.orderBy(S.BLOCK).rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select(*SERIES_KEYS, S.BLOCK, F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_size").over(series).alias("_total"))
    d = features.join(F.broadcast(blocks), [*SERIES_KEYS, S.BLOCK], "left").withColumns({
        S.RN: (F.col("_place") + F.coalesce("_before", F.lit(0))).cast("bigint"),
        S.N: F.coalesce("_total", "_placed").cast("bigint"),
    })
    return d.drop(*PLACE_COLUMNS, "_before", "_total")


def keep_selected(rows: DataFrame, run_config: DataFrame) -> DataFrame:
    """Rows whose run takes all tickers or lists the row's ticker."""
    every = all_ticker_runs(run_config)
    pairs = broadcast_checked(run_tickers(run_config).withColumn("_listed", F.lit(True)))
    d = rows.join(pairs, ["run_id", "ticker"], "left")
    keep = F.col("_listed").isNotNull()
    if every:
        keep = keep | F.col("run_id").isin(*every)
    return d.filter(keep).drop("_listed")


def warmup_trim_counts(split_rows: DataFrame, features: DataFrame) -> DataFrame:
    """Per (run, split) present in the split table: rows before and after the trim, and tickers kept.

    Both sides are reduced to one row per (run, split) before they meet, so
    the join is between two tables of at most runs x 3 rows.
    """
    rows_in = split_rows.groupBy("run_id", "split").agg(F.count(F.lit(1)).alias("rows_in"))
    rows_out = features.groupBy("run_id", "split").agg(
        F.count(F.lit(1)).alias("rows_out"), F.countDistinct("ticker").alias("tickers_out")
    )
    d = rows_in.join(rows_out, ["run_id", "split"], "left")
    out = F.coalesce(F.col("rows_out"), F.lit(0)).cast("bigint")
    return d.select(
        F.col("run_id").cast("bigint").alias("run_id"),
        "split",
        F.col("rows_in").cast("bigint").alias("rows_in"),
        out.alias("rows_out"),
        (F.col("rows_in") - out).cast("bigint").alias("dropped"),
        F.coalesce(F.col("tickers_out"), F.lit(0)).cast("bigint").alias("tickers_out"),
    )
