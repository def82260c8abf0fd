"""Training histories: per-epoch rows, best epochs, checkpoints and early stopping.

A stored history holds four per-epoch arrays (loss, val_loss, mae, val_mae).
Questions about one history (its best epoch, the epochs a keep-best
checkpoint would save, the epoch early stopping fires at) are answered with
array higher-order functions on the row itself, so no history is ever
exploded and regrouped; the per-epoch table is an ``explode`` for analysis.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.sizing import broadcast_checked

ARRAYS = ["loss", "val_loss", "mae", "val_mae"]


def _clean(a: Column) -> Column:
    """The array with NaN elements as null."""
    return F.transform(a, lambda x: F.when(~F.isnan(x), x))


def history_epochs(histories: DataFrame) -> DataFrame:
    """One row per history and epoch (1 .. longest array), NaN elements as null."""
    longest = F.greatest(*[F.coalesce(F.size(a), F.lit(0)) for a in ARRAYS])
    d = histories.withColumn("_len", longest).filter(F.col("_len") > 0)
    d = d.select(
        "history_id", "run_id", "model", "trial", "written_at", *ARRAYS,
        F.explode(F.sequence(F.lit(1), F.col("_len"))).alias("epoch"),
    )
    vals = [F.get(_clean(F.col(a)), F.col("epoch") - 1).alias(a) for a in ARRAYS]
    return d.select("history_id", "run_id", "model", "trial", "written_at", F.col("epoch").cast("int"), *vals)


def ragged_histories(histories: DataFrame) -> DataFrame:
    """Histories whose four arrays differ in length (a null array counts as length 0)."""
    sizes = [F.coalesce(F.size(a), F.lit(0)) for a in ARRAYS]
    return histories.select("history_id", "run_id", "model", "trial", *[s.alias(f"{a}_len") for s, a in zip(sizes, ARRAYS)]).filter(
        F.greatest(*[F.col(f"{a}_len") for a in ARRAYS]) != F.least(*[F.col(f"{a}_len") for a in ARRAYS])
    )


def _indexed(a: str) -> Column:
    """Array of (value, epoch) structs of a history array."""
    return F.transform(F.col(a), lambda x, i: F.struct(x.alias("v"), (i + 1).alias("e")))


def best_epoch(histories: DataFrame) -> DataFrame:
    """Per history: number of epochs, first epoch of minimum val_loss, its loss and val_mae."""
    # the minimum of (value, epoch) structs is the smallest value at its first epoch
    valid = F.filter(_indexed("val_loss"), lambda s: s["v"].isNotNull() & ~F.isnan(s["v"]))
    best = F.array_min(valid)
    epoch = best["e"]
    return histories.select(
        "history_id", "run_id", "model", "trial",
        F.size("val_loss").cast("int").alias("epochs_raw"),
        best.alias("_b"),
        F.col("val_mae"),
        F.col("val_loss").isNull().alias("_none"),
    ).select(
        "history_id", "run_id", "model", "trial",
        F.when(~F.col("_none"), F.col("epochs_raw")).alias("epochs"),
        F.when(~F.col("_none"), F.col("_b.e")).cast("int").alias("best_epoch"),
        F.when(~F.col("_none"), F.col("_b.v")).alias("best_val_loss"),
        F.when(~F.col("_none"), F.get(F.col("val_mae"), F.col("_b.e") - 1)).alias("best_val_mae"),
    )


def _improves(vl: Column) -> Column:
    """Per epoch: True when its value is strictly below every earlier value (epoch 1 always)."""
    prior = F.transform(vl, lambda x, i: F.when(i > 0, F.array_min(F.slice(vl, 1, i))))
    return F.zip_with(vl, prior, lambda x, p: p.isNull() | (x < p))


def checkpoint_epochs(histories: DataFrame) -> DataFrame:
    """Epochs whose val_loss is strictly below all earlier epochs (keep-best checkpoints)."""
    d = histories.filter(F.col("val_loss").isNotNull()).withColumn("_imp", _improves(F.col("val_loss")))
    d = d.select("history_id", F.posexplode(F.arrays_zip(F.col("val_loss").alias("v"), F.col("_imp").alias("f"))).alias("_i", "_z"))
    return d.filter(F.col("_z.f")).select("history_id", (F.col("_i") + 1).cast("int").alias("epoch"), F.col("_z.v").alias("val_loss"))


def early_stop_epoch(histories: DataFrame, run_config: DataFrame) -> DataFrame:
    """Per history: the epoch early stopping with the run's patience fires, and the best epoch then.

    An epoch improves when its val_loss is strictly below every earlier one.
    Stopping fires at the first epoch e with e - (last improving epoch <= e)
    >= patience; best_epoch is the last improving epoch up to it (or to the end).
    """
    patience = broadcast_checked(run_config.select("run_id", "patience"))
    d = histories.filter(F.col("val_loss").isNotNull()).join(patience, "run_id", "left")
    d = d.withColumn("_imp", _improves(F.col("val_loss")))
    last_imp = F.transform(
        F.col("_imp"),
        lambda b, i: F.array_max(
            F.filter(F.transform(F.slice(F.col("_imp"), 1, i + 1), lambda f, j: F.when(f, j + 1)), lambda v: v.isNotNull())
        ),
    )
    d = d.withColumn("_last", last_imp)
    stops = F.filter(
        F.transform(F.col("_last"), lambda li, i: F.when((i + 1) - li >= F.col("patience"), i + 1)), lambda v: v.isNotNull()
    )
    d = d.withColumn("_stop", F.get(stops, 0))
    best = F.when(F.col("_stop").isNotNull(), F.get(F.col("_last"), F.col("_stop") - 1)).otherwise(
        F.get(F.col("_last"), F.size("_last") - 1)
    )
    return d.select(
        "history_id", "run_id", "model", F.col("patience").cast("int"),
        best.cast("int").alias("best_epoch"),
        F.col("_stop").cast("int").alias("stop_epoch"),
        F.coalesce(F.col("_stop") == F.size("val_loss"), F.lit(False)).alias("ends_at_stop"),
    )


def current_histories(histories: DataFrame) -> DataFrame:
    """Per (run, model, trial): the newest stored history (ties by larger id) and how many it replaced."""
    newest = F.max_by(F.struct("history_id", "written_at", F.size("loss").alias("epochs")), F.struct("written_at", "history_id"))
    agg = histories.groupBy("run_id", "model", "trial").agg(newest.alias("_c"), F.count(F.lit(1)).alias("_k"))
    return agg.select(
        "run_id", "model", "trial", F.col("_c.history_id").alias("history_id"), F.col("_c.written_at").alias("written_at"),
        F.col("_c.epochs").cast("int").alias("epochs"), (F.col("_k") - 1).cast("bigint").alias("replaced"),
    )
