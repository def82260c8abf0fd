"""Audits of price histories, of ranges and of stored splits against pandas."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.operators import price_quality
from panelcast.operators.features import build_features
from panelcast.operators.runs import materialize_splits
from panelcast.plans import jobs
from tests.support import data_dir

PANEL = "ticker string, Date timestamp, Open double, High double, Low double, Close double, Volume bigint, file_path string, line_no int"


def prices(ticker, n, seed):
    """Closes with long frozen stretches, zeros, jumps, gaps, missing fields and days with several rows."""
    rng = np.random.default_rng(seed)
    close = np.round(50 + np.cumsum(rng.normal(size=n) * (rng.random(n) < 0.3)), 2)
    close[n // 5 : n // 2] = 40.0
    close[[n // 8, n // 8 + 3, -1]] = 0.0
    days = np.cumsum(rng.choice([0, 1, 1, 3, 40], n, p=[0.1, 0.4, 0.3, 0.19, 0.01]))
    part = lambda c, off: None if rng.random() < 0.02 else float(c + off)
    return [(ticker, dt.datetime(2019, 1, 1, i % 24) + dt.timedelta(days=int(d)), part(c, 0), part(c, rng.choice([1, 1, 1, -1])), part(c, -1), float(c), 0, f"{ticker}.csv", i) for i, (c, d) in enumerate(zip(close, days))]


@pytest.mark.parametrize("block_rows", [7, 32768])
def test_price_quality_equals_pandas(spark, block_rows):
    rows = prices("A", 300, 1) + prices("B", 60, 2) + [("C", dt.datetime(2020, 1, 1), 1.0, 1.0, 1.0, 1.0, 0, "C.csv", 1)] + [("D", dt.datetime(2020, 1, 1), 1.0, 1.0, 1.0, 5.0, 0, "D.csv", i) for i in range(20)]
    got = {r.ticker: tuple(r)[1:] for r in price_quality.price_quality(spark.createDataFrame(rows, PANEL), block_rows).collect()}
    expected = {}
    for ticker, g in pd.DataFrame(rows, columns=[c.split()[0] for c in PANEL.split(", ")]).groupby("ticker"):
        g = g.sort_values(["Date", "file_path", "line_no"]).reset_index(drop=True)
        bad = (g.Low > g.High) | (g.Open < g.Low) | (g.Open > g.High) | (g.Close < g.Low) | (g.Close > g.High)
        before = g.Close.shift()
        jump = (g.Close / before - 1).abs().where(before.notna() & (before != 0))
        gap = g.Date.dt.normalize().diff().dt.days.max()
        flat = g.groupby((g.Close != before).cumsum()).size().max()
        at = jump.idxmax() if jump.notna().any() else None
        expected[ticker] = (len(g), int(g[["Open", "High", "Low"]].isna().any(axis=1).sum()), int(bad.sum()), 0 if gap != gap else int(gap), int(flat), *((None, None) if at is None else (jump[at], g.Date[at].to_pydatetime())))
    assert got == expected


def test_runs_with_equal_split_settings_share_a_stored_table(spark, tmp_path):
    inputs, out, small = tmp_path / "inputs", tmp_path / "out", data_dir("sf0.001")
    for name in ("quote_files", "quote_lines"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{inputs}/{name}.parquet")
    rc = spark.read.parquet(f"{small}/run_config.parquet")
    first = rc.where("size(selected_tickers) > 2").orderBy("run_id").limit(1)
    shuffled = F.concat(F.reverse(F.transform("selected_tickers", lambda t: F.concat(F.lit(" "), F.lower(t)))), F.slice("selected_tickers", 1, 1))
    later = F.col("val_end") + F.expr("interval 1 day")
    copies = [
        first, first.withColumns({"run_id": F.lit(101).cast("bigint"), "selected_tickers": shuffled, "max_epochs": F.lit(1)}), first.withColumns({"run_id": F.lit(102).cast("bigint"), "val_end": later}),
        first.withColumns({"run_id": F.lit(103).cast("bigint"), "selected_tickers": F.lit(None).cast("array<string>")}), first.withColumns({"run_id": F.lit(104).cast("bigint"), "selected_tickers": F.array(F.lit(" "))}),
        first.withColumns({"run_id": F.lit(105).cast("bigint"), "selected_tickers": F.array().cast("array<string>")}),
    ]
    runs = copies[0]
    for more in copies[1:]:
        runs = runs.unionByName(more)
    runs.coalesce(1).write.parquet(f"{inputs}/run_config.parquet")

    def stored():
        return {r.run_id: tuple(r)[1:] for r in jobs.split_cache_by_settings(spark, str(inputs), str(out)).collect()}, len(list(out.glob("*/*/*/_SUCCESS")))

    got, tables = stored()
    rows = materialize_splits(jobs.price_file_ingest(spark, str(inputs)), runs).groupBy("run_id").pivot("split", ["train", "val", "test"]).count().fillna(0)
    counts = {r.run_id: tuple(r)[1:] for r in rows.collect()}
    own = min(got)
    assert {run: found[2:] for run, found in got.items()} == {run: counts.get(run, (0, 0, 0)) for run in got}
    assert tables == 4 and got[101] == got[own] and got[103] == got[105] and len({found[0] for found in got.values()}) == 4
    assert stored() == (got, 4)
    spark.read.parquet(f"{small}/quote_files.parquet").limit(0).write.mode("append").parquet(f"{inputs}/quote_files.parquet")
    assert stored() == (got, 8)
