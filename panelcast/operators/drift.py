"""How far val and test samples leave the value range that the scaler saw in training.

A sample leaves the range of a feature if one of the rows of its window does.
The position of the latest such row is carried along the series, and a window
holds one if that position lies inside it. So no window has to be built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.sizing import broadcast_checked
from panelcast.operators import series as S
from panelcast.operators.features import SERIES_KEYS
from panelcast.operators.scaling import CANDIDATES
from panelcast.operators.sequences import numbered_features

COLUMNS = [*CANDIDATES, "y"]
FACTS = ["below", "above", "lowest", "highest"]


def feature_range_drift(features: DataFrame, scalers: DataFrame, run_config: DataFrame, block_rows: int = S.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per run, later split and scaled column: samples, those below and above the trained range, and both ranges."""
    longest = run_config.agg(F.max("lookback")).first()[0] or 1
    bounds = scalers.groupBy("run_id").agg(F.map_from_entries(F.collect_list(F.struct("column", F.struct("data_min", "data_max")))).alias("_range"))
    d = numbered_features(features.where("split in ('val', 'test')"), run_config).where(F.col(S.N) > F.col("L") + F.col("H"))
    d = d.join(broadcast_checked(bounds), "run_id")
    d = S.with_blocks(d, block_rows=max(block_rows, longest), halo_rows=longest)

    upto = S.block_window(SERIES_KEYS).rowsBetween(Window.unboundedPreceding, 0)
    value = {c: F.col("Close" if c == "y" else c).cast("float").cast("double") for c in COLUMNS}
    breach = {f"{c}_below": value[c] < F.element_at("_range", F.lit(c))["data_min"] for c in COLUMNS}
    breach |= {f"{c}_above": value[c] > F.element_at("_range", F.lit(c))["data_max"] for c in COLUMNS}
    d = S.drop_halo(d.select("*", *(F.last(F.when(b, F.col(S.RN)), ignorenulls=True).over(upto).alias(n) for n, b in breach.items())))

    # Row r ends the window of a sample whose target is H rows later, and is itself the target of another.
    rn, n, lookback, horizon = F.col(S.RN), F.col(S.N), F.col("L"), F.col("H")
    ends, in_window, is_target = rn.between(lookback, n - horizon), rn <= n - horizon, rn >= lookback + horizon
    sums = [F.count_if(is_target).alias("samples")]
    for c in COLUMNS:
        for side in ("below", "above"):
            latest = F.col(f"{c}_{side}")
            sums.append(F.count_if(is_target & (latest == rn) if c == "y" else ends & (latest > rn - lookback)).alias(f"{c}_{side}"))
        own = F.when(is_target if c == "y" else in_window, value[c])
        sums += [F.min(own).alias(f"{c}_lowest"), F.max(own).alias(f"{c}_highest")]
    found = d.groupBy("run_id", "split").agg(*sums)
    stacked = F.explode(F.array(*(F.struct(F.lit(c).alias("column"), *(F.col(f"{c}_{f}").alias(f) for f in FACTS)) for c in COLUMNS)))
    found = found.select("run_id", "split", "samples", stacked.alias("c")).select("run_id", "split", "samples", "c.*")
    trained = scalers.select("run_id", "column", F.col("data_min").alias("train_min"), F.col("data_max").alias("train_max"))
    return found.join(trained, ["run_id", "column"]).select("run_id", "split", "column", "samples", *FACTS, "train_min", "train_max")
