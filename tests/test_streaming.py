"""The running error monitor over forecasts that arrive in parts, with restarts in between."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd

from panelcast.streaming import error_monitor


def _part(spark, rows, folder):
    spark.createDataFrame(rows, error_monitor.PREDICTION_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_totals_survive_restarts_without_double_counting(spark, tmp_path):
    day = dt.date(2024, 1, 2)
    parts = [
        [(1, 1, "LSTM", "test", "AAA", day, 10.0, 11.0), (2, 1, "lstm", "test", "AAA", day, 10.0, None)],
        [(3, 1, "lstm", "test", "BBB", day, 20.0, 18.0), (4, 1, "gru", "val", "AAA", day, 5.0, float("nan"))],
        # a repeated forecast under a new id counts again
        [(5, 1, "lstm", "test", "BBB", day, 20.0, 18.0), (6, 2, "gru", "val", "aaa", day, 0.0, 1.0)],
    ]
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    for rows in parts:
        _part(spark, rows, landing)
        error_monitor.start_error_monitor(spark, landing, table, ckpt).awaitTermination()
    # a restart with nothing new must leave the totals as they are
    error_monitor.start_error_monitor(spark, landing, table, ckpt).awaitTermination()

    got = error_monitor.error_totals(spark, table).toPandas().set_index(["run_id", "model", "split"])
    rows = pd.DataFrame([r for p in parts for r in p], columns=["pred_id", "run_id", "model", "split", "ticker", "d", "y_true", "y_pred"])
    rows = rows[rows.y_pred.notna()]
    rows["model"] = rows.model.str.lower()
    rows["e"] = rows.y_true - rows.y_pred
    exp = rows.groupby(["run_id", "model", "split"]).agg(n=("e", "size"), sse=("e", lambda e: float((e * e).sum())), last=("pred_id", "max"))
    assert sorted(got.index) == sorted(exp.index)
    for k, r in exp.iterrows():
        g = got.loc[k]
        assert g["n"] == r["n"] and g["last_pred_id"] == r["last"]
        assert math.isclose(g["MSE"], r["sse"] / r["n"], rel_tol=1e-12)
    assert got.loc[(1, "lstm", "test"), "n"] == 3
