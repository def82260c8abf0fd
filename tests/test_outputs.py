"""What jobs leave behind for others: tables, text lists, CSV and JSON, and the reuse of stored splits."""

from __future__ import annotations

import csv
import json
import statistics
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from panelcast.functions.ranking import numbered
from panelcast.operators.evaluation import exact_medians
from panelcast.plans import jobs
from tests.support import data_dir


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def lines(folder: Path) -> list[str]:
    return [line for file in sorted(folder.glob("part-*")) for line in file.read_text().splitlines()]


def test_ingest_leaves_panel_status_and_quarantine(spark, small, tmp_path):
    panel = jobs.price_file_ingest(spark, small, str(tmp_path / "in"))
    rejected = jobs.rejected_quote_lines(spark, small, str(tmp_path / "in"))
    status = spark.read.parquet(str(tmp_path / "in/file_status"))
    assert spark.read.parquet(str(tmp_path / "in/panel")).count() == panel.count() > 0
    assert spark.read.parquet(str(tmp_path / "in/quarantine")).count() == rejected.count()
    assert status.count() == jobs.ingest_file_status(spark, small).count()


def test_ticker_lists_are_in_order(spark, small, tmp_path):
    screened, available = defaultdict(list), defaultdict(list)
    for r in jobs.ticker_screening(spark, small, str(tmp_path)).orderBy("run_id", "rank").collect():
        screened[r["run_id"]].append(r["ticker"])
    for r in jobs.ticker_availability_check(spark, small, str(tmp_path)).where("status = 'available'").orderBy("run_id", "ticker").collect():
        available[r["run_id"]].append(r["ticker"])
    for name, expected in (("screened_tickers", screened), ("available_tickers", available)):
        assert {int(f.name.partition("=")[2]): lines(f) for f in (tmp_path / name).glob("run_id=*")} == expected


def test_reports_are_readable_outside_spark(spark, tmp_path, small):
    report = jobs.evaluation_report(spark, small, str(tmp_path)).collect()
    parts = [list(csv.DictReader(f.open())) for f in (tmp_path / "evaluation_csv").glob("part-*")]
    written = {(r["run_id"], r["model"], r["split"]): float(r["RMSE"]) for part in parts for r in part}
    assert written == {(str(r["run_id"]), r["model"], r["split"]): r["RMSE"] for r in report}
    summary = {r["run_id"]: r for r in jobs.run_summary(spark, small, str(tmp_path)).collect()}
    documents = [json.loads(line) for line in lines(tmp_path / "run_summary")]
    assert len(documents) == len(summary) > 0
    assert all([m["model"] for m in d["metrics"]] == [m["model"] for m in summary[d["run_id"]]["metrics"]] for d in documents)


def test_splits_are_reused_until_settings_or_files_change(spark, small, tmp_path):
    inputs, out = tmp_path / "inputs", tmp_path / "out"
    for name in ("quote_files", "quote_lines", "run_config"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{inputs}/{name}.parquet")

    def stored():
        rows = jobs.split_materialize(spark, str(inputs), str(out))
        return rows.count(), len(list(out.glob("splits-*/*/_SUCCESS"))), len(list(out.glob("split-counts-*/*/_SUCCESS")))

    first = stored()
    assert first[0] > 0 and first[1:] == (1, 1)
    assert stored() == first
    spark.read.parquet(f"{small}/quote_files.parquet").limit(0).write.mode("append").parquet(f"{inputs}/quote_files.parquet")
    assert stored() == (first[0], 2, 2)
    spark.read.parquet(f"{small}/run_config.parquet").limit(1).withColumn("run_id", F.lit(999).cast("long")).write.mode("append").parquet(f"{inputs}/run_config.parquet")
    assert stored()[1:] == (3, 3)


def test_medians_are_exact(spark):
    groups = {"odd": [5.0, 1.0, 9.0], "even": [4.0, 1.0], "one": [7.0], "tied": [2.0] * 900 + [3.0] * 900, "long": [float(i * 7919 % 30011) for i in range(30010)]}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values] + [("odd", None), ("none", None)], "k string, v double")
    found = {r["k"]: r["median"] for r in exact_medians(rows.repartition(7), ["k"], "v").collect()}
    assert found == {k: statistics.median(values) for k, values in groups.items()}


def test_numbers_follow_the_order_across_ranges(spark):
    rows = spark.range(5000).withColumn("v", F.col("id") % 17).repartition(6)
    found = numbered(rows, [F.desc("v"), "id"], "n").orderBy("n").collect()
    assert [r["n"] for r in found] == list(range(1, 5001))
    assert [(r["v"], r["id"]) for r in found] == sorted(((i % 17, i) for i in range(5000)), key=lambda x: (-x[0], x[1]))
    assert numbered(rows.limit(0), ["id"], "n").count() == 0
