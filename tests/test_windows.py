"""Lookback windows, scaling and baselines against brute force on a small built panel."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from panelcast.operators import  sequences
from panelcast.operators import features as feat
from panelcast.plans.settings import single_run

PANEL = "ticker string, Date timestamp, Open double, High double, Low double, Close double, Volume bigint, file_path string, line_no int"
L, H = 5, 2


@pytest.fixture(scope="module")
def built(spark):
    rng = np.random.default_rng(3)
    rows = []
    # lengths chosen around the eligibility edge: warm-up 19 rows (SMA_20) per split
    for ticker, n in (("A", 120), ("B", 26), ("C", 27), ("D", 60)):
        close = 50 + np.cumsum(rng.normal(0, 1, n))
        for i in range(n):
            day = dt.datetime(2010, 1, 1) + dt.timedelta(days=i)
            op = None if (ticker == "D" and i == 40) else float(close[i] - 0.5)  # one row dropped after the indicators
            rows.append((ticker, day, op, float(close[i] + 1), float(close[i] - 1), float(close[i]), 0, f"f/{ticker}.csv", i + 1))
    panel = spark.createDataFrame(rows, PANEL)
    rc = single_run(spark, train_end="2010-03-15", val_end="2010-04-10", indicators=["SMA_20"], lookback=L, horizon=H)
    features = feat.build_features(panel, rc)
    return rc, features


def _brute_samples(fp: pd.DataFrame) -> pd.DataFrame:
    cols = ["Open", "High", "Low", "Close", "SMA_20"]
    out = []
    for (split, ticker), g in fp.sort_values(["Date", "file_path", "line_no"]).groupby(["split", "ticker"]):
        v = g[cols].to_numpy(np.float32)
        n = len(g)
        if n <= L + H:
            continue
        for i in range(n - L - H + 1):
            out.append((split, ticker, g["line_no"].iloc[i + L + H - 1], v[i : i + L].tolist(), float(v[i + L + H - 1, 3])))
    return pd.DataFrame(out, columns=["split", "ticker", "line_no", "X", "y"])


def test_sequences_equal_brute_force(built):
    rc, features = built
    exp = _brute_samples(features.toPandas())
    got = sequences.build_sequences(features, rc).toPandas()
    assert len(got) == len(exp) > 0
    m = exp.merge(got, on=["split", "ticker", "line_no"], suffixes=("_e", "_g"))
    assert len(m) == len(exp)
    for _, r in m.iterrows():
        np.testing.assert_allclose(np.array(list(map(list, r["X_g"])), dtype=np.float32), np.array(r["X_e"], dtype=np.float32))
        assert np.float32(r["y_g"]) == np.float32(r["y_e"])


def test_eligibility_is_strict(built):
    rc, features = built
    el = sequences.sequence_eligibility(features, rc).toPandas()
    assert ((el["n"] > L + H) == el["eligible"]).all()
    assert (el.loc[el.eligible, "samples"] == el.loc[el.eligible, "n"] - L - H + 1).all()
    assert (el.loc[~el.eligible, "samples"] == 0).all()


def test_feature_rows_know_their_positions(spark):
    rows = []
    for ticker, n in (("A", 5000), ("B", 90)):  # A takes several blocks
        for i in range(n):
            day = dt.datetime(2000, 1, 1) + dt.timedelta(hours=i)
            rows.append((ticker, day, None if i % 97 == 5 else 1.0, 2.0, 1.0, 1.0 + i % 13, 0, f"f/{ticker}.csv", i + 1))
    rc = single_run(spark, "2000-06-15", "2000-07-01", ["SMA_20"], L, H, run_id=1).union(single_run(spark, "2000-06-15", "2000-07-01", [], L, H, run_id=2))
    features = feat.build_features(spark.createDataFrame(rows, PANEL), rc, block_rows=2048)
    got = feat.with_positions(features).select("run_id", "split", "ticker", "line_no", "_rn", "_n").toPandas().sort_values("line_no")
    series = got.groupby(["run_id", "split", "ticker"])["line_no"]
    assert got["_n"].max() > 2048 and set(got["run_id"]) == {1, 2}
    assert (got["_rn"] == series.cumcount() + 1).all() and (got["_n"] == series.transform("size")).all()
