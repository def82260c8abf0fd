"""One job per result: each takes a session and a data folder and returns a DataFrame.

The data folder holds the workload's tables as ``<name>.parquet``:
``quote_files`` and ``quote_lines`` (delivered price files), ``run_config``
(configured runs), ``predictions`` (stored forecasts), ``fit_histories``
(stored training histories) and ``watch_list`` (requested tickers).

Jobs with an ``out_dir`` also leave their output there for later jobs and
readers outside Spark. It has to be new to them; without it, the output goes
to a work folder that ends with the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import bars as bar_ops
from panelcast.operators import baselines, coverage, daily, drift, evaluation, history, ingest, next_run, price_quality, profile, runs, screening, sequences, stored_forecasts
from panelcast.operators import features as feat
from panelcast.operators import indicators as ind
from panelcast.operators import scaling
from panelcast.operators import forecasters as fc
from panelcast.plans import stages
from panelcast.session import fresh_dir
from panelcast.sources import stored
from panelcast.sources.price_files import read_price_folder

PANEL_KEY = ["ticker"]


# ---- ingest ---------------------------------------------------------------

def price_file_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The typed, validated daily price panel built from the delivered files; stored beside the files' status."""
    t, out = stages.tables(spark, data_dir), out_dir or fresh_dir(spark, "ingest")
    status = stored.write_table(ingest.file_status(t.quote_files, t.quote_lines), f"{out}/file_status")
    ingest.require_accepted(status)
    return stored.write_table(ingest.build_panel(t.quote_files, t.quote_lines), f"{out}/panel")


def csv_folder_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The panel of a folder of CSV files, stored beside the files' status; skipped files are reported there with their reason."""
    out, (files, lines) = out_dir or fresh_dir(spark, "folder-ingest"), read_price_folder(spark, folder)
    panel = stored.write_table(ingest.build_panel(files, lines), f"{out}/panel")
    ingest.require_accepted(stored.write_table(ingest.file_status(files, lines, panel), f"{out}/file_status"))
    return panel


def daily_bar_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The panel with one bar per ticker and day, stored as a table."""
    bars = daily.daily_bars(stages.panel(spark, data_dir), stages.tables(spark, data_dir).quote_files)
    return stored.write_table(bars, f"{out_dir or fresh_dir(spark, 'daily')}/daily_panel")


def ingest_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: accepted or skipped, why, and lines loaded and dropped."""
    t = stages.tables(spark, data_dir)
    return ingest.file_status(t.quote_files, t.quote_lines)


def rejected_quote_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines of accepted files that ingest does not load, with the first reason; stored as a quarantine table."""
    t, out = stages.tables(spark, data_dir), out_dir or fresh_dir(spark, "rejected")
    return stored.write_table(ingest.rejected_lines(t.quote_files, t.quote_lines), f"{out}/quarantine")


# ---- panel profile ----------------------------------------------------------

def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, distinct tickers, date range and accepted files of the panel."""
    t = stages.tables(spark, data_dir)
    accepted = ingest.accepted_files(t.quote_files).count()
    return profile.panel_profile(stages.panel(spark, data_dir), accepted)


def ticker_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.ticker_row_counts(stages.panel(spark, data_dir))


def top_tickers_by_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.top_tickers_by_rows(stages.panel(spark, data_dir), 10)


def ticker_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.ticker_profile(stages.panel(spark, data_dir))


def ticker_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.ticker_price_stats(stages.panel(spark, data_dir))


def first_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.first_tickers(stages.panel(spark, data_dir))


def panel_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.panel_preview(stages.panel(spark, data_dir))


def duplicate_bar_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_bars(stages.panel(spark, data_dir))


def ticker_file_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.ticker_file_collisions(stages.panel(spark, data_dir))


def price_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_quality.price_quality(stages.panel(spark, data_dir))


def close_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.close_histogram(stages.panel(spark, data_dir))


# ---- indicators over the whole panel, per ticker ----------------------------

def _panel_indicators(spark, data_dir, names, extra=()):
    panel = stored.stage_table(stages.panel(spark, data_dir), "panel")
    return ind.add_indicators(panel, PANEL_KEY, names=names, extra=extra)


def sma_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _panel_indicators(spark, data_dir, ["SMA_20", "SMA_50"])
    return d.select("ticker", "Date", "file_path", "line_no", "Close", "SMA_20", "SMA_50")


def ema_12(spark: SparkSession, data_dir: str) -> DataFrame:
    return _panel_indicators(spark, data_dir, ["EMA_12"]).select("ticker", "Date", "file_path", "line_no", "EMA_12")


def rsi_14(spark: SparkSession, data_dir: str) -> DataFrame:
    return _panel_indicators(spark, data_dir, ["RSI_14"]).select("ticker", "Date", "file_path", "line_no", "RSI_14")


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _panel_indicators(spark, data_dir, ["MACD"])
    return d.select("ticker", "Date", "file_path", "line_no", "MACD", "MACD_signal")


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _panel_indicators(spark, data_dir, ["BB"])
    return d.select("ticker", "Date", "file_path", "line_no", "BB_high", "BB_low")


def close_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return _panel_indicators(spark, data_dir, ["change"]).select("ticker", "Date", "file_path", "line_no", "change")


def dilated_lag_filter(spark: SparkSession, data_dir: str, weights=(0.5, 0.3, 0.2)) -> DataFrame:
    d = _panel_indicators(spark, data_dir, [], extra=[ind.dilated_lags(weights)])
    return d.select("ticker", "Date", "file_path", "line_no", "lag_1", "lag_2", "lag_4", "lag_8")


# ---- runs and splits --------------------------------------------------------

def split_materialize(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every run's rows tagged train, val or test, stored by run and split beside their counts.

    A stored table is used again while neither the run settings nor the
    delivered files have changed.
    """
    out, rc = out_dir or fresh_dir(spark, "splits"), stages.tables(spark, data_dir).run_config
    version = stages.input_version(spark, data_dir)
    rows = stored.write_once(stages.splits(spark, data_dir), f"{out}/splits-{version}", ["run_id", "split"])
    stored.write_once(runs.split_row_counts(rows, rc), f"{out}/split-counts-{version}")
    return rows


def split_cache_by_settings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each run's stored split and its rows; runs with the same tickers and bounds share one table.

    A table in ``out_dir`` is used again by any later run with these settings,
    whatever else it sets, until a delivered file changes.
    """
    out, rc, version = out_dir or fresh_dir(spark, "split-cache"), stages.tables(spark, data_dir).run_config, stages.delivered_version(spark, data_dir)
    found = runs.split_fingerprints(rc.withColumns({c: F.col(c).cast("timestamp") for c in ("train_end", "val_end")})).collect()  # settings: a row a run
    panel, counts = None, {}
    for fingerprint, first in sorted({(r.fingerprint, r.first_run_id) for r in found}):
        folder = f"{out}/{version}/{fingerprint}"
        if panel is None and not stored.path_exists(spark, folder):
            panel = stored.stage_table(stages.panel(spark, data_dir), "panel")
        rows = runs.materialize_splits(stages.panel(spark, data_dir) if panel is None else panel, rc.where(F.col("run_id") == first)).drop("run_id")
        kept = stored.write_once(rows, folder, ["split"]).groupBy("split").count().collect()
        counts[fingerprint] = {r["split"]: r["count"] for r in kept}
    rows = [(r.run_id, r.fingerprint, r.first_run_id, *(counts[r.fingerprint].get(s, 0) for s in runs.SPLITS)) for r in found]
    return spark.createDataFrame(rows, "run_id bigint, fingerprint string, first_run_id bigint, train_rows bigint, val_rows bigint, test_rows bigint")


def split_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.split_row_counts(stages.splits(spark, data_dir), stages.tables(spark, data_dir).run_config)


def split_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.split_presence(stages.splits(spark, data_dir))


def approx_distinct_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.approx_distinct_tickers(stages.panel(spark, data_dir), stages.splits(spark, data_dir))


def test_price_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.test_price_classes(stages.splits(spark, data_dir))


# ---- screening ---------------------------------------------------------------

def ticker_screening(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tickers that pass each run's screening, ranked; their names are also written as text, by run."""
    out, rc = out_dir or fresh_dir(spark, "screening"), stages.tables(spark, data_dir).run_config
    found = stored.write_table(screening.ticker_screening(stages.panel(spark, data_dir), rc), f"{out}/screening")
    stored.write_run_lists(found, "ticker", "rank", f"{out}/screened_tickers")
    return found


def next_run_settings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each run's screening changes in its ticker selection.

    ``settings`` in ``out_dir`` gets a JSON document per run, ready for the next
    one, and ``runs_without_tickers`` the runs that no ticker is valid for.
    """
    out, rc = out_dir or fresh_dir(spark, "next-run"), stages.tables(spark, data_dir).run_config
    panel = stored.stage_table(stages.panel(spark, data_dir), "panel")
    present = next_run.present_selection(rc, panel)
    changes = stored.write_table(next_run.compare_selection(screening.ticker_screening(panel, rc), present, rc), f"{out}/changes")
    stored.write_json(next_run.next_settings(changes, rc), f"{out}/settings")
    stored.write_table(changes.where("size(recommended) = 0").select("run_id"), f"{out}/runs_without_tickers")
    return changes


def screened_top50(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.screened_top(ticker_screening(spark, data_dir), 50)


def price_bucket_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    rc = stages.tables(spark, data_dir).run_config
    return screening.price_bucket_listing(ticker_screening(spark, data_dir), rc)


def ticker_availability_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The status of each run's requested tickers; the available ones are also written as text, by run."""
    out, rc = out_dir or fresh_dir(spark, "availability"), stages.tables(spark, data_dir).run_config
    found = stored.write_table(screening.ticker_availability(stages.panel(spark, data_dir), rc), f"{out}/availability")
    stored.write_run_lists(found.where("status = 'available'"), "ticker", "ticker", f"{out}/available_tickers")
    return found


def requested_not_in_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.requested_not_in_test(ticker_availability_check(spark, data_dir))


def availability_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    rc = stages.tables(spark, data_dir).run_config
    return screening.availability_status_totals(ticker_availability_check(spark, data_dir), rc)


def watch_list_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    t = stages.tables(spark, data_dir)
    return screening.watch_list_resolution(t.watch_list, stages.panel(spark, data_dir))


# ---- features, windows, scaling ----------------------------------------------

def feature_panel_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored.stage_table(stages.features(spark, data_dir).select(*feat.FEATURE_COLUMNS), "features")


def warmup_trim_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = stored.stage_table(stages.panel(spark, data_dir), "panel")
    s = runs.materialize_splits(panel, stages.tables(spark, data_dir).run_config)
    return feat.warmup_trim_counts(s, stages.features(spark, data_dir, panel))


def sequence_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.samples(spark, data_dir)


def sequence_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.sequence_eligibility(stages.features(spark, data_dir), stages.tables(spark, data_dir).run_config)


def window_mean_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.window_mean_pool(stages.samples(spark, data_dir))


def scaler_fit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each run's scaling parameters, stored as a table."""
    return stored.write_table(stages.scalers(spark, data_dir), f"{out_dir or fresh_dir(spark, 'scaling')}/scalers")


def scaled_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.scaled(spark, data_dir)


def inverse_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    f = stages.features(spark, data_dir)
    scalers = stored.stage_table(stages.scalers(spark, data_dir, f), "scalers")
    return scaling.inverse_scale(stages.scaled(spark, data_dir, f, scalers), scalers)


def feature_range_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each run's val and test samples leave the ranges its scaler was fitted on."""
    f = stages.features(spark, data_dir)
    return drift.feature_range_drift(f, stored.stage_table(stages.scalers(spark, data_dir, f), "scalers"), stages.tables(spark, data_dir).run_config)


def run_metadata(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each run's features, window shape and sample counts, stored as one JSON document a run."""
    found = sequences.run_metadata(stages.samples(spark, data_dir), stages.tables(spark, data_dir).run_config)
    return stored.write_json(found, f"{out_dir or fresh_dir(spark, 'metadata')}/run_metadata")


# ---- baselines ------------------------------------------------------------------

def _store_closes(rows: DataFrame) -> DataFrame:
    return stored.stage_table(rows, "window-closes")


def persistence_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.persistence_baseline(stages.samples(spark, data_dir))


def window_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.window_mean_baseline(stages.samples(spark, data_dir))


def least_squares_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.least_squares_baseline(stages.samples(spark, data_dir), store=_store_closes)


def baseline_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.baseline_leaderboard(stages.samples(spark, data_dir), store=_store_closes)


# ---- stored forecasts ---------------------------------------------------------------

def _predictions(spark, data_dir):
    return stages.tables(spark, data_dir).predictions


def evaluation_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Error metrics per run, model and split, stored as a table and as CSV."""
    out = out_dir or fresh_dir(spark, "evaluation")
    report = stored.write_table(evaluation.evaluation_report(_predictions(spark, data_dir)), f"{out}/evaluation")
    stored.write_csv(report, f"{out}/evaluation_csv")
    return report


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.model_leaderboard(evaluation_report(spark, data_dir))


def metric_comparison_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.metric_comparison_long(evaluation_report(spark, data_dir))


def ticker_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.ticker_error_breakdown(_predictions(spark, data_dir))


def monthly_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.monthly_error_breakdown(_predictions(spark, data_dir))


def cross_run_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.cross_run_model_comparison(model_leaderboard(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each run's best model, test metrics and data facts, stored as one JSON document a run."""
    p = _predictions(spark, data_dir)
    found = evaluation.run_summary(p, evaluation.evaluation_report(p))
    return stored.write_json(found, f"{out_dir or fresh_dir(spark, 'summary')}/run_summary")


def residual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.residual_stats(_predictions(spark, data_dir))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    r = evaluation.residuals(_predictions(spark, data_dir))
    return profile.equal_width_histogram(r, "residual", evaluation.KEYS, 100)


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.approx_residual_quantiles(_predictions(spark, data_dir))


def parity_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.parity_bounds(_predictions(spark, data_dir))


def truth_vs_forecast_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.truth_vs_forecast_sample(_predictions(spark, data_dir), 500)


def scaled_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.scaled_error_metrics(_predictions(spark, data_dir), stored.stage_table(stages.scalers(spark, data_dir), "scalers"))


def forecast_coverage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Missing and surplus forecasts per run, model and split; both are also stored as tables."""
    t, out = stages.tables(spark, data_dir), out_dir or fresh_dir(spark, "coverage")
    samples = stages.samples(spark, data_dir).select("run_id", "split", "ticker", "Date", "file_path", "line_no")
    samples = stored.stage_table(samples, "sample-keys")
    keyed = coverage.keyed_forecasts(t.sample_forecasts)
    groups = coverage.expected_groups(keyed, samples, t.run_config)
    stored.write_table(coverage.uncovered_samples(keyed, samples, groups), f"{out}/samples_without_forecast")
    stored.write_table(coverage.surplus_forecasts(keyed, samples), f"{out}/surplus_forecasts")
    return coverage.forecast_coverage(keyed, samples, groups)


def _latest_forecasts(spark, data_dir):
    facts = stored.stage_table(stored_forecasts.sample_facts(stages.samples(spark, data_dir)), "sample-facts")
    return stored_forecasts.latest_forecasts(stages.tables(spark, data_dir).sample_forecasts, facts)


def forecast_skill_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether stored forecasts beat the last close, and how often they get the direction right."""
    return stored_forecasts.forecast_skill(_latest_forecasts(spark, data_dir))


def ensemble_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored test forecasts of each run's models, blended by their validation errors."""
    return stored_forecasts.blend_forecasts(stored.stage_table(_latest_forecasts(spark, data_dir), "latest-forecasts"))


# ---- training histories ------------------------------------------------------------

def _histories(spark, data_dir):
    return stages.tables(spark, data_dir).fit_histories


def history_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.history_epochs(_histories(spark, data_dir))


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.best_epoch(_histories(spark, data_dir))


def checkpoint_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.checkpoint_epochs(_histories(spark, data_dir))


def early_stop_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    t = stages.tables(spark, data_dir)
    return history.early_stop_epoch(t.fit_histories, t.run_config)


def ragged_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histories whose four per-epoch arrays differ in length (a missing array counts as empty)."""
    return history.ragged_histories(_histories(spark, data_dir))


# ---- stand-in panels from other tables ----------------------------------------

def orders_priority_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return bar_ops.orders_priority_bars(stages.tables(spark, data_dir).orders)


def events_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return bar_ops.events_hourly_bars(stages.tables(spark, data_dir).events)


def supplier_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return bar_ops.supplier_price_bars(stages.tables(spark, data_dir).lineitem)


def built_panel_sample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, indicators and windows on the order-priority bars; rows per split at each step."""
    from panelcast.plans.settings import single_run

    rc = single_run(
        spark, train_end="1999-12-31", val_end="2000-12-31",
        indicators=["SMA_20", "SMA_50", "EMA_12", "RSI_14", "MACD"], lookback=30, horizon=1,
    )
    panel = bar_ops.as_panel(orders_priority_bars(spark, data_dir))
    split_rows = runs.materialize_splits(panel, rc)
    features = feat.build_features(panel, rc)
    samples = sequences.build_sequences(features, rc)
    a = split_rows.groupBy("split").agg(F.count(F.lit(1)).alias("split_rows"))
    b = features.groupBy("split").agg(F.count(F.lit(1)).alias("feature_rows"))
    c = samples.groupBy("split").agg(F.count(F.lit(1)).alias("samples"), F.countDistinct("ticker").alias("tickers"))
    grid = spark.createDataFrame([(s,) for s in runs.SPLITS], "split string")
    out = grid.join(a, "split", "left").join(b, "split", "left").join(c, "split", "left")
    return out.select("split", *[F.coalesce(x, F.lit(0)).cast("bigint").alias(x) for x in ("split_rows", "feature_rows", "samples", "tickers")])


# ---- learning ---------------------------------------------------------------------

def _learning_inputs(spark, data_dir):
    """Run settings, scalers and scaled samples for learners; the features that both need are computed once and stored."""
    rc = stages.tables(spark, data_dir).run_config
    f = stored.stage_table(stages.features(spark, data_dir), "features")
    scalers = stored.stage_table(stages.scalers(spark, data_dir, f), "scalers")
    return rc, scalers, stages.learning_samples(f, scalers, rc)


def linear_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear regression per run on flattened scaled train windows; val and test forecasts."""
    rc, scalers, scaled = _learning_inputs(spark, data_dir)
    return fc.fit_and_forecast(scaled, scalers, rc, fc.linear)


def tree_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded random forest per run on flattened scaled train windows; val and test forecasts."""
    rc, scalers, scaled = _learning_inputs(spark, data_dir)
    return fc.fit_and_forecast(scaled, scalers, rc, fc.forest)


def boosted_forecaster_with_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees per run, tree count chosen on val with the run's patience; test forecasts."""
    rc, scalers, scaled = _learning_inputs(spark, data_dir)
    return fc.boosted_with_validation(scaled, scalers, rc)


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every configured run from raw files to leaderboard, intermediates written as tables."""
    from panelcast.plans.pipeline import run_pipeline

    return run_pipeline(spark, data_dir, fresh_dir(spark, "run"))


def custom_indicator_function(spark: SparkSession, data_dir: str, periods: int = 10) -> DataFrame:
    """A user series function (10-row momentum of close) applied per run, split and ticker."""
    from panelcast.operators.custom import apply_series_function, momentum

    d = apply_series_function(stages.splits(spark, data_dir), feat.SERIES_KEYS, momentum(periods), "momentum", lookback=periods)
    return d.select("run_id", "split", "ticker", "Date", "file_path", "line_no", "Close", "momentum")
