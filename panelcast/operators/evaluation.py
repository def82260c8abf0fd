"""Error metrics, leaderboards and residual analysis of stored forecasts.

Forecast rows carry run, model, split, ticker, target date, the actual value
``y_true`` and the forecast ``y_pred``. Rows whose forecast is null or NaN are
left out of every metric; repeated rows all count. All metrics are grouped
aggregates (partial aggregation before the shuffle), guarded against the
division cases that Spark's ANSI mode would otherwise raise on.

Metric rules (e = y_true - y_pred):
MSE = mean e^2; RMSE = sqrt(MSE); MAE = mean |e|;
R2 = 1 - sum e^2 / sum (y_true - mean y_true)^2, 1 (or 0) when the
denominator is 0 and the numerator is (or is not) 0, null for fewer than 2 rows;
MAPE = 100 * mean |e / y_true| over rows with y_true <> 0, null if none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.sizing import broadcast_checked

KEYS = ["run_id", "model", "split"]
METRICS = ["MSE", "RMSE", "MAE", "R2", "MAPE"]


def usable(predictions: DataFrame, upper_model: bool = False) -> DataFrame:
    """Forecast rows with a real forecast, model name normalised in case."""
    model = F.upper("model") if upper_model else F.lower("model")
    return predictions.filter(F.col("y_pred").isNotNull() & ~F.isnan("y_pred")).withColumn("model", model)


def _err() -> Column:
    return F.col("y_true") - F.col("y_pred")


def _ape() -> Column:
    return F.when(F.col("y_true") != 0, F.abs(F.try_divide(_err(), F.col("y_true"))))


def metric_aggs(with_r2: bool = True) -> list[Column]:
    """Aggregates giving n, sums for MSE/MAE/R2 and the MAPE mean."""
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.avg(_err() * _err()).alias("MSE"),
        F.avg(F.abs(_err())).alias("MAE"),
        (F.avg(_ape()) * 100.0).alias("MAPE"),
    ]
    if with_r2:
        aggs += [F.sum(_err() * _err()).alias("_sse"), (F.var_pop("y_true") * F.count(F.lit(1))).alias("_sst")]
    return aggs


def r2_column() -> Column:
    """R2 from the summed squared error and total sum of squares."""
    return (
        F.when(F.col("n") < 2, F.lit(None).cast("double"))
        .when(F.col("_sst") == 0, F.when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(1.0 - F.try_divide(F.col("_sse"), F.col("_sst")))
    )


def metrics_by(rows: DataFrame, keys: list[str]) -> DataFrame:
    """n, MSE, RMSE, MAE, R2 and MAPE per group of ``keys``."""
    agg = rows.groupBy(*keys).agg(*metric_aggs())
    return agg.select(*keys, "n", "MSE", F.sqrt("MSE").alias("RMSE"), "MAE", r2_column().alias("R2"), "MAPE")


def evaluation_report(predictions: DataFrame) -> DataFrame:
    """Metrics per run, model (upper-cased) and split."""
    return metrics_by(usable(predictions, upper_model=True), KEYS)


def model_leaderboard(report: DataFrame) -> DataFrame:
    """Each run's test models ranked by RMSE (ties by name); rank 1 is the best."""
    rank = F.row_number().over(Window.partitionBy("run_id").orderBy(F.col("RMSE").asc_nulls_last(), "model"))
    return report.filter(F.col("split") == "test").select(
        "run_id", rank.cast("int").alias("rank"), "model", "RMSE", "MAE", "R2", "MAPE"
    ).withColumn("is_best", F.col("rank") == 1)


def metric_comparison_long(report: DataFrame) -> DataFrame:
    """The metrics table in long form: one row per run, model, split and metric."""
    return report.unpivot(KEYS, METRICS, "metric", "value")


def _grouped_errors(predictions: DataFrame, extra: list[str], extra_cols: dict[str, Column]) -> DataFrame:
    rows = usable(predictions).withColumns(extra_cols)
    agg = rows.groupBy(*KEYS, *extra).agg(*metric_aggs(with_r2=False))
    return agg.select(*KEYS, *extra, "n", F.sqrt("MSE").alias("RMSE"), "MAE", "MAPE")


def ticker_error_breakdown(predictions: DataFrame) -> DataFrame:
    """RMSE, MAE and MAPE per run, model, split and ticker (ticker case-folded)."""
    return _grouped_errors(predictions, ["ticker"], {"ticker": F.upper(F.trim(F.col("ticker")))})


def monthly_error_breakdown(predictions: DataFrame) -> DataFrame:
    """RMSE, MAE and MAPE per run, model, split and calendar month of the target date."""
    return _grouped_errors(predictions, ["month"], {"month": F.trunc("target_date", "month")})


def cross_run_model_comparison(leaderboard: DataFrame) -> DataFrame:
    """Per model name across runs: runs with a test row, wins, mean and best RMSE and its run."""
    return leaderboard.groupBy("model").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("rank") == 1).alias("wins"),
        F.avg("RMSE").alias("mean_rmse"),
        F.min("RMSE").alias("best_rmse"),
        F.min_by("run_id", F.struct("RMSE", "run_id")).alias("best_run"),
    )


def run_summary(predictions: DataFrame, report: DataFrame) -> DataFrame:
    """One record per run with test metrics: best model, ranked metric records, dataset facts."""
    board = model_leaderboard(report)
    records = board.groupBy("run_id").agg(
        F.min_by(F.struct("model", "RMSE"), "rank").alias("_best"),
        F.sort_array(F.collect_list(F.struct("rank", "model", "RMSE", "MAE", "R2", "MAPE"))).alias("_ranked"),
    )
    test = predictions.filter(F.col("split") == "test")
    facts = test.groupBy("run_id").agg(
        F.countDistinct(F.upper(F.trim(F.col("ticker")))).alias("test_tickers"),
        F.count(F.lit(1)).alias("test_rows"),
        F.min("target_date").alias("first_date"),
        F.max("target_date").alias("last_date"),
    )
    metric = F.transform(
        "_ranked",
        lambda r: F.struct(r["model"].alias("model"), r["RMSE"].alias("RMSE"), r["MAE"].alias("MAE"), r["R2"].alias("R2"), r["MAPE"].alias("MAPE")),
    )
    return records.join(facts, "run_id", "left").select(
        "run_id",
        F.col("_best.model").alias("best_model"),
        F.col("_best.RMSE").alias("best_rmse"),
        metric.alias("metrics"),
        "test_tickers",
        "test_rows",
        "first_date",
        "last_date",
    )


def residuals(predictions: DataFrame) -> DataFrame:
    """Residual y_pred - y_true and percent residual (null when y_true = 0) per usable row."""
    rows = usable(predictions)
    res = F.col("y_pred") - F.col("y_true")
    return rows.withColumn("residual", res).withColumn(
        "pct", F.when(F.col("y_true") != 0, F.try_divide(res, F.col("y_true")) * 100.0)
    )


def exact_medians(rows: DataFrame, keys: list[str], column: str) -> DataFrame:
    """The exact median of ``column`` per group; no group is sorted or held whole.

    Approximate quantiles just below and above the middle fence in a narrow
    range. Rows under it are only counted; the distinct values inside it are
    put in order, and the median is read off at its rank.
    """
    fence = F.percentile_approx(column, [0.499, 0.501], 10_000)
    fences = rows.groupBy(*keys).agg(F.count(column).alias("_n"), fence.alias("_fence"))
    fenced = rows.join(fences, keys).where(F.col(column) <= F.col("_fence")[1])
    value = F.when(F.col(column) >= F.col("_fence")[0], F.col(column))  # null: below the fence
    counts = fenced.groupBy(*keys, "_n", value.alias("_value")).agg(F.count("*").alias("_rows"))
    upto = F.sum("_rows").over(Window.partitionBy(*keys).orderBy(F.col("_value").asc_nulls_first()))
    placed = counts.withColumn("_upto", upto)
    low, high = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
    holds = [F.min(F.when(F.col("_upto") >= rank, F.col("_value"))) for rank in (low, high)]
    return placed.groupBy(*keys).agg(((holds[0] + holds[1]) / 2).alias("median"))


def residual_stats(predictions: DataFrame) -> DataFrame:
    """Mean, exact median, population std and mean absolute percent residual per group."""
    rows = residuals(predictions)
    stats = rows.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("residual").alias("mean"),
        F.stddev_pop("residual").alias("std"),
        F.avg(F.abs("pct")).alias("mean_abs_pct"),
    )
    medians = exact_medians(rows, KEYS, "residual")
    return stats.join(medians, KEYS, "left").select(*KEYS, "n", "mean", "median", "std", "mean_abs_pct")


def approx_residual_quantiles(predictions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles of residuals per group by the Greenwald-Khanna sketch (rank error about 1/accuracy)."""
    q = F.percentile_approx("residual", [0.25, 0.5, 0.75], accuracy)
    return residuals(predictions).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        *KEYS, "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")
    )


def parity_bounds(predictions: DataFrame) -> DataFrame:
    """Joint low and high of actual and forecast values per group, for a parity diagonal."""
    return usable(predictions).groupBy(*KEYS).agg(
        F.least(F.min("y_true"), F.min("y_pred")).alias("lo"),
        F.greatest(F.max("y_true"), F.max("y_pred")).alias("hi"),
    )


def truth_vs_forecast_sample(predictions: DataFrame, k: int = 500) -> DataFrame:
    """The first ``k`` test forecasts of each run and model by ticker, date and id.

    A top-k per group: the window keeps at most k rows per group after a
    per-task partial cut, so no group is gathered whole.
    """
    rows = usable(predictions).filter(F.col("split") == "test").withColumn("ticker", F.upper(F.trim(F.col("ticker"))))
    w = Window.partitionBy("run_id", "model").orderBy(F.col("ticker").asc_nulls_first(), "target_date", "pred_id")
    return rows.withColumn("seq", F.row_number().over(w).cast("int")).filter(F.col("seq") <= k).select(
        "run_id", "model", "seq", "pred_id", "ticker", "target_date", "y_true", "y_pred"
    )


def scaled_error_metrics(predictions: DataFrame, scalers: DataFrame) -> DataFrame:
    """MAE, MSE and clamped MAPE in scaled units with each run's target scaler."""
    target = broadcast_checked(
        scalers.filter(F.col("column") == "y").select("run_id", F.col("scale").alias("_s"), F.col("min_").alias("_m"))
    )
    rows = usable(predictions).join(target, "run_id")
    yt = F.col("y_true") * F.col("_s") + F.col("_m")
    yp = F.col("y_pred") * F.col("_s") + F.col("_m")
    e = yt - yp
    return rows.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        (F.avg(F.abs(e) / F.greatest(F.abs(yt), F.lit(1e-7))) * 100.0).alias("mape"),
    )
