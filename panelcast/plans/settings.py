"""Run settings built in code, in the layout of the ``run_config`` table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

RUN_SCHEMA = (
    "run_id bigint, run_name string, start_date date, train_end timestamp, val_end timestamp, min_years double, "
    "lookback int, horizon int, indicators array<string>, selected_tickers array<string>, price_low double, "
    "price_high double, patience int, max_epochs int, seed int, models array<string>"
)


def single_run(
    spark: SparkSession,
    train_end: str,
    val_end: str,
    indicators: list[str],
    lookback: int,
    horizon: int,
    tickers: list[str] | None = None,
    run_id: int = 0,
    models: list[str] | None = None,
    patience: int = 10,
    max_epochs: int = 30,
    seed: int = 42,
) -> DataFrame:
    """A one-row run settings table, for running the pipeline on a panel outside ``run_config``."""
    row = (
        run_id, f"run_{run_id}", None, dt.datetime.fromisoformat(train_end), dt.datetime.fromisoformat(val_end), 0.0,
        lookback, horizon, indicators, tickers or [], 0.0, 1e300, patience, max_epochs, seed, models or [],
    )
    return spark.createDataFrame([row], RUN_SCHEMA)
