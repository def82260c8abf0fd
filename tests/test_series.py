"""The blocked series layout and recurrences against plain pandas on long and short series."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.operators import indicators as ind
from panelcast.operators import series as S
from panelcast.operators.profile import coverage_years

SCHEMA = "ticker string, Date timestamp, file_path string, line_no int, Open double, High double, Low double, Close double"


@pytest.fixture(scope="module")
def prices(spark):
    rng = np.random.default_rng(7)
    rows = []
    for ticker, n in (("LONG", 5000), ("SHORT", 40), ("ONE", 1)):
        close = 100 + np.cumsum(rng.normal(0, 1, n))
        day0 = dt.datetime(2000, 1, 1)
        for i in range(n):
            rows.append((ticker, day0 + dt.timedelta(days=i), f"f/{ticker}.csv", i + 1, 1.0, 2.0, 0.5, float(close[i])))
    # two rows on one date: the file path and line number decide their order
    rows.append(("SHORT", dt.datetime(2000, 1, 5), "f/SHORT.csv", 1000, 1.0, 2.0, 0.5, 99.0))
    pdf = pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")])
    return spark.createDataFrame(pdf, SCHEMA), pdf


def _expected(pdf: pd.DataFrame) -> pd.DataFrame:
    out = []
    for _, g in pdf.sort_values(["ticker", "Date", "file_path", "line_no"]).groupby("ticker", sort=False):
        g = g.copy()
        c = g["Close"]
        g["SMA_20"] = c.rolling(20).mean()
        g["EMA_12"] = c.ewm(span=12, adjust=False, min_periods=12).mean()
        d = c.diff().fillna(0.0)
        up = d.clip(lower=0).ewm(alpha=1 / 14, adjust=False).mean()
        down = (-d).clip(lower=0).ewm(alpha=1 / 14, adjust=False).mean()
        rsi = 100 - 100 / (1 + up / down)
        rsi[down == 0] = 100.0
        rsi.iloc[:13] = np.nan
        g["RSI_14"] = rsi
        macd = c.ewm(span=12, adjust=False).mean() - c.ewm(span=26, adjust=False).mean()
        macd.iloc[:25] = np.nan
        g["MACD"] = macd
        g["MACD_signal"] = macd.ewm(span=9, adjust=False, min_periods=9).mean()
        m, s = c.rolling(20).mean(), c.rolling(20).std(ddof=0)
        g["BB_high"], g["BB_low"] = m + 2 * s, m - 2 * s
        out.append(g)
    return pd.concat(out)


@pytest.mark.parametrize("block_rows", [S.DEFAULT_BLOCK_ROWS, 2048])
def test_indicators_match_pandas(prices, block_rows):
    df, pdf = prices
    got = ind.add_indicators(df, ["ticker"], names=["SMA_20", "EMA_12", "RSI_14", "MACD", "BB"], block_rows=block_rows).toPandas()
    exp = _expected(pdf)
    key = ["ticker", "file_path", "line_no"]
    m = exp.merge(got, on=key, suffixes=("_e", "_g"))
    assert len(m) == len(pdf) == len(got)
    for c in ["SMA_20", "EMA_12", "RSI_14", "MACD", "MACD_signal", "BB_high", "BB_low"]:
        e, g = m[f"{c}_e"].to_numpy(float), m[f"{c}_g"].to_numpy(float)
        assert np.array_equal(np.isnan(e), np.isnan(g)), c
        ok = ~np.isnan(e)
        np.testing.assert_allclose(g[ok], e[ok], rtol=1e-9, atol=1e-9, err_msg=c)


def test_row_numbers_are_a_total_order(prices):
    df, pdf = prices
    got = S.number_rows(df, ["ticker"], ind.ORDER, "Date").toPandas()
    for t, g in got.groupby("ticker"):
        assert sorted(g["_rn"]) == list(range(1, len(g) + 1))
        assert set(g["_n"]) == {len(g)}
    short = got[got.ticker == "SHORT"].sort_values("_rn")
    assert list(short["line_no"][:6]) == [1, 2, 3, 4, 5, 1000]


def test_halo_rows_do_not_survive(prices):
    df, _ = prices
    d = S.with_blocks(S.number_rows(df, ["ticker"], ind.ORDER, "Date"), block_rows=1024, halo_rows=100)
    assert d.filter("_halo").count() == 4 * 100
    assert S.drop_halo(d).count() == df.count()


@pytest.mark.parametrize("block_rows", [2048, 8192, S.DEFAULT_BLOCK_ROWS])
def test_indicators_hold_through_a_long_flat_stretch(spark, block_rows):
    close = [*(100 + np.cumsum(np.random.default_rng(3).normal(0, 1, 100))), *[90.0] * 4000]
    day0 = dt.datetime(2000, 1, 1)
    pdf = pd.DataFrame([("FLAT", day0 + dt.timedelta(days=i), "f", i + 1, 1.0, 2.0, 0.5, float(c)) for i, c in enumerate(close)], columns=[c.split()[0] for c in SCHEMA.split(", ")])
    got = ind.add_indicators(spark.createDataFrame(pdf, SCHEMA), ["ticker"], ["RSI_14", "EMA_12"], block_rows=block_rows).toPandas().sort_values("line_no")
    expected = _expected(pdf)
    for name in ("RSI_14", "EMA_12"):
        np.testing.assert_allclose(got[name].to_numpy(float), expected[name].to_numpy(float), rtol=1e-9, equal_nan=True)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_coverage_counts_whole_days_in_any_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        years = spark.sql("select timestamp'2018-01-02' a, timestamp'2020-07-02' b").select(coverage_years("a", "b")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert years == 912 / 365


def test_rows_are_shuffled_once_to_their_block(prices):
    df, _ = prices
    rows, several = S.in_blocks(df, ["ticker"], ind.ORDER, "Date", block_rows=1024, halo_rows=100)
    rows, key = rows.toPandas(), ["ticker", "line_no"]
    numbered = S.number_rows(df, ["ticker"], ind.ORDER, "Date").toPandas().set_index(key)["_rn"]
    own = rows[~rows["_halo"]].set_index(key)["_rn"]
    assert several and own.index.is_unique and own.sort_index().equals(numbered.sort_index())
    for (ticker, _), block in rows.groupby(["ticker", "_block"], dropna=False):
        assert sorted(block["_rn"]) == list(range(block["_rn"].min(), block["_rn"].max() + 1))
        first = block.loc[~block["_halo"], "_rn"].min()
        assert first - block["_rn"].min() >= min(100, first - 1) and len(block) <= 1024 + 100 + 2 * 31
    plan = ind.add_indicators(df, ["ticker"], ["SMA_20", "RSI_14", "MACD"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_tasks_hold_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(S, "TASK_ROWS", 500)
    rows = [(f"T{i % 40}", dt.datetime(2000, 1, 1) + dt.timedelta(hours=i), "f", i, float(i)) for i in range(20_000)]
    df = spark.createDataFrame(rows, "ticker string, Date timestamp, file_path string, line_no int, Close double")
    d, _ = S.in_blocks(df, ["ticker"], ind.ORDER, "Date")
    tasks = d.groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("rows"), F.countDistinct("ticker").alias("series")).collect()
    assert len(tasks) > 15 and sum(t.series for t in tasks) == 40 and sum(t.rows for t in tasks) == 20_000


def test_rolling_columns_visit_few_rows_and_keep_flat_bands_flat(spark):
    close = [*np.random.default_rng(5).normal(0.1, 1e-3, 100), *[0.7] * 60]
    rows = [("FLAT", dt.datetime(2000, 1, 1) + dt.timedelta(days=i), "f", i + 1, float(c)) for i, c in enumerate(close)]
    df = spark.createDataFrame(rows, "ticker string, Date timestamp, file_path string, line_no int, Close double")
    d = ind.add_indicators(df, ["ticker"], ["SMA_20", "SMA_50", "BB"])
    frames = re.findall(r"specifiedwindowframe\(RowFrame, -(\d+), currentrow", d._jdf.queryExecution().executedPlan().toString())
    assert frames and max(map(int, frames)) < 10
    got = d.toPandas().sort_values("line_no")
    np.testing.assert_allclose(got["SMA_50"], pd.Series(close).rolling(50).mean(), rtol=1e-12, equal_nan=True)
    flat = got[got["line_no"] >= 120]
    assert (flat["BB_high"] == flat["BB_low"]).all()
